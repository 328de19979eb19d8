"""Remove passages that already occur in an earlier document, using seed-and-extend matching.

1. *Seed.* Winnowing selects a short n-gram anchor in every window. Identical windows select the
   same anchor, so no duplicate is missed. Anchors are counted, and unique ones are dropped.
2. *Join.* The remaining occurrences are shuffled by anchor, each with the words of the windows that
   selected it.
3. *Extend.* Matches are extended from the anchor in both directions, word by word. Occurrences that
   still match form an equivalence class, so a passage in n documents costs n steps and pairs are
   never enumerated.
4. *Remove.* Matches at least one window long are merged into maximal spans, which are removed.

Hashes only select candidates. Matching compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapsewatch.llm import arrays, blocks
from lapsewatch.llm.blocks import BlockedCorpus, flatten_column
from lapsewatch.llm.tasks import (
    table_to_columns,
    select_texts_with_ids,
    with_passthrough_field,
)
from lapsewatch.llm.words import Words, to_utf8_bytes

# A null passage marks a duplicate already detected within its block or in the combine stage.
_SEEDS_SCHEMA = (
    "block int, bucket int, doc_id array<bigint>, start array<int>, length array<int>, "
    "lead array<smallint>, passage array<binary>"
)
_REPEATS_SCHEMA = "block int, bucket int, start array<int>, end array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    anchor_words: int = 6,
    hot_anchor: int = 4096,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, the ``removed`` spans
    as word offsets (0-based, end-exclusive), and the ``keep`` columns in a ``carried`` struct. Each
    word is removed together with its trailing whitespace; the rest of the text is unchanged.

    To limit skew, anchors with at least ``hot_anchor`` occurrences are split by window.
    ``hot_anchor`` and ``anchor_words`` affect performance only, never the result.

    Null texts stay null and have no words. Texts shorter than a window are unchanged, and long
    texts are not truncated. Duplicates within a document, or across rows with the same id, are
    kept. Rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows.
    """
    if not 1 <= anchor_words <= window_words:
        raise ValueError("an anchor needs at least one word and must fit into a window")
    texts = select_texts_with_ids(documents, keep)
    corpus = BlockedCorpus.of(texts)
    hot_threshold = min(hot_anchor, blocks.MAX_COUNT)
    job = _SeedAndExtend(window_words, anchor_words, hot_threshold, corpus.count)
    anchor_counts = corpus.count_keys(job.anchor_hashes)
    seeds = corpus.visit(anchor_counts, job.shared_seeds, _SEEDS_SCHEMA)
    repeats = blocks.per_bucket(
        corpus.thinned(seeds, job.thin), job.extend, _REPEATS_SCHEMA
    )
    return corpus.visit(
        repeats, _remove_repeats, with_passthrough_field(_RESULT_SCHEMA, texts)
    )


@dataclass(frozen=True)
class _SeedAndExtend:
    window: int
    anchor: int
    hot: int
    buckets: int

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its anchor."""
        return self.window - self.anchor

    def _anchors(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash and position, and the first and last window to select it."""
        ngrams = arrays.ngram_hashes(hashes, self.anchor)
        window_mask = arrays.window_fits_mask(words.bounds, self.window)
        anchor_pos, first_window, last_window = arrays.winnow(
            ngrams, self.reach + 1, window_mask
        )
        return arrays.mix64(ngrams[anchor_pos]), anchor_pos, first_window, last_window

    def anchor_hashes(self, block: pa.Table) -> np.ndarray:
        """Return the hash of every anchor in a block."""
        words = Words.of(to_utf8_bytes(block["text"]))
        return self._anchors(words, words.hashes())[0]

    def _shared_anchors(
        self, words: Words, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return non-unique anchors. Hot anchors get one entry per window, keyed by window hash."""
        hashes = words.hashes()
        keys, anchor_pos, first_window, last_window = self._anchors(words, hashes)
        counts = blocks.lookup_hash_counts(keys, anchor_counts, self.buckets)
        is_hot = counts >= self.hot
        is_regular = (counts > 1) & ~is_hot
        window_counts = (last_window - first_window + 1)[is_hot]
        hot_windows = arrays.concat_ranges(first_window[is_hot], window_counts)
        window_keys = np.zeros(len(hot_windows), np.uint64)
        for offset in range(self.window):
            window_keys = arrays.mix64(window_keys ^ hashes[hot_windows + offset])
        hot_columns = (
            window_keys,
            np.repeat(anchor_pos[is_hot], window_counts),
            hot_windows,
            hot_windows,
        )
        return tuple(
            np.concatenate([column[is_regular], hot_column])
            for column, hot_column in zip(
                (keys, anchor_pos, first_window, last_window), hot_columns
            )
        )

    def shared_seeds(self, block: pa.Table, anchor_counts: pa.Table) -> dict:
        """Emit the passages around shared anchors, shuffling only the earliest copy of each."""
        words = Words.of(to_utf8_bytes(block["text"]))
        keys, anchor_pos, start, last_window = self._shared_anchors(
            words, anchor_counts
        )
        end = last_window + self.window
        byte_ranges = zip(words.starts[start].tolist(), words.ends[end - 1].tolist())
        passages = pa.array(
            (words.data[left:right] for left, right in byte_ranges), pa.binary()
        )
        doc_ids = block["doc_id"].to_numpy()[
            arrays.segment_indices(words.bounds, start)
        ]
        buckets, passages = self._settle(
            blocks.hash_to_bucket(keys, self.buckets), passages, doc_ids
        )
        span_columns = {
            "start": start,
            "length": end - start,
            "lead": anchor_pos - start,
        }
        return blocks.route_to_buckets(
            block, buckets, doc_id=doc_ids, passage=passages, **span_columns
        )

    def thin(self, batch: pa.Table) -> dict:
        """Combine seeds from several blocks, forwarding only the earliest copy of each passage."""
        seeds = {
            name: flatten_column(batch, name)
            for name in ("doc_id", "start", "length", "lead")
        }
        block_ids, buckets = (
            blocks.spread(batch, name, "start") for name in ("block", "bucket")
        )
        passages = pc.list_flatten(batch["passage"]).combine_chunks()
        buckets, passages = self._settle(buckets, passages, seeds["doc_id"])
        return blocks.group_by_block_and_bucket(
            block_ids, buckets, passage=passages, **seeds
        )

    def _settle(
        self, buckets: np.ndarray, passages: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Null out passages that have an exact duplicate under a smaller ``doc_id``.

        These entries need no further matching and can go to any bucket, so they are hashed by id.
        """
        is_duplicate = _has_earlier_duplicate(
            arrays.factorize(passages.fill_null(b"")), doc_ids
        )
        doc_buckets = blocks.hash_to_bucket(arrays.mix64(doc_ids), self.buckets)
        return np.where(is_duplicate, doc_buckets, buckets), pc.if_else(
            is_duplicate, None, passages
        )

    def extend(self, bucket: pa.Table) -> dict:
        """Return the span around each seed covered by windows that occur in an earlier document."""
        passages = pc.list_flatten(bucket["passage"]).combine_chunks()
        start = flatten_column(bucket, "start").copy()
        length = flatten_column(bucket, "length")
        end = start + length
        is_duplicate = passages.is_null().to_numpy(zero_copy_only=False)
        seeds = np.flatnonzero(~is_duplicate)
        words = pc.ascii_split_whitespace(
            passages.drop_null().view(pa.string())
        ).flatten()
        words_before = flatten_column(bucket, "lead")[seeds]
        left, right = self._grow(
            arrays.factorize(words),
            length[seeds],
            words_before,
            flatten_column(bucket, "doc_id")[seeds],
        )
        is_duplicate[seeds] = left >= 0
        end[seeds] = start[seeds] + words_before + self.anchor + right
        start[seeds] += words_before - left
        block_ids = blocks.spread(bucket, "block", "start")
        return blocks.route_to_blocks(
            bucket,
            block_ids[is_duplicate],
            start=start[is_duplicate],
            end=end[is_duplicate],
        )

    def _grow(
        self,
        word_ids: np.ndarray,
        length: np.ndarray,
        words_before: np.ndarray,
        doc_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how many words full-window matches extend left and right of each anchor.

        Both values are -1 for anchors with no match.
        """
        anchor_pos = arrays.lengths_to_bounds(length)[:-1] + words_before
        words_after = length - words_before - self.anchor

        def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
            return arrays.factorize(
                classes << 32 | word_ids.take(anchor_pos + offset, mode="clip")
            )

        anchor_classes = np.zeros(len(anchor_pos), np.int64)
        for offset in range(self.anchor):
            anchor_classes = refine_classes(anchor_classes, offset)
        left_classes = [anchor_classes]
        right_classes = [anchor_classes]
        for step in range(self.reach):
            left_classes.append(refine_classes(left_classes[-1], -1 - step))
            right_classes.append(refine_classes(right_classes[-1], self.anchor + step))

        left_extent, right_extent = np.full((2, len(anchor_pos)), -1, np.int32)
        for left in range(self.reach + 1):
            right = self.reach - left
            candidates = np.flatnonzero((words_before >= left) & (words_after >= right))
            window_classes = arrays.factorize(
                left_classes[left][candidates] << 32 | right_classes[right][candidates]
            )
            duplicates = candidates[
                _has_earlier_duplicate(window_classes, doc_ids[candidates])
            ]
            left_extent[duplicates] = left
            right_extent[duplicates] = np.maximum(right_extent[duplicates], right)
        return left_extent, right_extent


def _has_earlier_duplicate(classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose equivalence class contains a smaller ``doc_id``."""
    min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, classes, doc_ids)
    return doc_ids > min_doc_ids[classes]


def _remove_repeats(block: pa.Table, repeats: pa.Table) -> dict:
    texts = to_utf8_bytes(block["text"])
    words = Words.of(texts)
    starts, ends = arrays.merge_spans(
        words.bounds, flatten_column(repeats, "start"), flatten_column(repeats, "end")
    )
    row_indices = arrays.segment_indices(words.bounds, starts)
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_spans = blocks.spans_by_text(
        words.byte_bounds, words.starts[starts], next_word_starts
    )
    deduped_texts = pa.array(blocks.remove_spans(texts, byte_spans), pa.binary()).view(
        pa.string()
    )
    return table_to_columns(block) | {
        "text": pc.if_else(block["text"].is_null(), None, deduped_texts),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)),
        "removed": blocks.spans_by_text(words.bounds, starts, ends),
    }

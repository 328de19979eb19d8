"""Detect benchmark items that have leaked into training documents.

A passage matches an item if the weighted Jaccard similarity of their shingle sets meets a
threshold, which limits how much of the item's weight a match can be missing. Candidates are found
by prefix filtering: each item is indexed by its rarest shingles until their combined weight exceeds
that limit, so every match contains at least one of them, however it was truncated or edited. The
most similar passage in each candidate document is then computed exactly.

The SimHash distance is informational only. It cannot be used for candidate generation, because no
practical Hamming radius covers all matches above the threshold.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from lapsewatch.llm import arrays
from lapsewatch.llm.simhash import MAX_WEIGHT, MAX_WINDOW, window_fingerprints
from lapsewatch.llm.tasks import (
    BATCH_BYTES,
    select_texts_with_ids,
    map_batches,
    map_groups,
    materialize_to_storage,
)
from lapsewatch.llm.words import Words
from lapsewatch.operators.ordering import with_window_columns

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, distance int, first_word bigint, "
    "end_word bigint"
)
# Each kana or CJK ideograph is its own word; non-alphanumeric non-ASCII characters become spaces.
_NON_ASCII_PATTERN = re.compile(r"([\u3040-\u30ff\u3400-\u9fff])|[^\x00-\x7f\w]")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
)
# Weight shingles by mean word length: long words are rarer and stronger evidence than "of the".
_WEIGHT_PER_BYTE = 5 / 8
_FINGERPRINT_WORDS = 2
# A lookup table on this many leading hash bits rejects most shingles before the binary search.
_PREFILTER_BITS = 22
# Target document block size for large benchmarks, and the per-row overhead excluding text.
_BLOCK_BYTES = 32 * 2**20
_ROW_BYTES = 256


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    index_bytes: int = 2**20,
) -> DataFrame:
    """Return the best passage for each matching (document, benchmark item) pair.

    The output columns are ``doc_id``, ``item_id``, ``similarity``, the SimHash Hamming
    ``distance``, and the passage's ``first_word`` and ``end_word`` (0-based, end exclusive). Words
    are alphanumeric runs, compared case-insensitively. A benchmark with up to ``index_bytes`` of
    text is broadcast. A larger one is split into parts of that size and shuffled to every block of
    documents.

    An item shorter than ``shingle_words`` is treated as a single shingle, so it matches only where
    its words appear consecutively. Documents and items with no words never match. Long texts are
    not truncated. Similarity ties are broken in favour of a verbatim passage, then the earliest.
    Duplicate documents are each reported, while items are deduplicated. Documents with a null id
    are dropped, but null item ids are allowed. Extra columns are ignored, and empty input returns
    no rows.
    """
    texts = select_texts_with_ids(documents)
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    items = materialize_to_storage(
        items.withColumn("bytes", octet_length("text")), "items"
    )
    order_by = [xxhash64("item_id", "text")]
    part_id = floor((col("running_bytes") - 1) / index_bytes)
    items = materialize_to_storage(
        with_window_columns(items, [], order_by, running=["bytes"]).withColumn(
            "part", part_id
        ),
        "items",
    )
    make_matcher = partial(
        _Matcher, shingle_words=shingle_words, min_similarity=min_similarity
    )
    if not items.filter("part > 0").isEmpty():
        return _scan_in_blocks(texts, items, make_matcher)
    matcher = make_matcher(list(map(tuple, items.select("item_id", "text").collect())))
    broadcast_matcher = documents.sparkSession.sparkContext.broadcast(matcher)
    return map_batches(
        texts, lambda batch: broadcast_matcher.value.matches(batch), _MATCHES_SCHEMA
    )


def _scan_in_blocks(
    texts: DataFrame, items: DataFrame, make_matcher: Callable[[list], _Matcher]
) -> DataFrame:
    """Run a block nested-loop join, buffering each document block and streaming benchmark parts."""
    texts = texts.withColumn("bytes", octet_length("text")).filter("bytes > 0")
    total_bytes = texts.agg(F.sum(col("bytes") + _ROW_BYTES)).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(
        2,
        min(shuffle_partitions, total_bytes // BATCH_BYTES),
        math.ceil(total_bytes / _BLOCK_BYTES),
    )
    texts = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)))
    items = items.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))

    def scan_block(block: Iterator[dict]) -> Iterator[tuple]:
        batches = []
        # Document rows have a null part, so they sort before the benchmark items.
        for part, rows in groupby(block, itemgetter("part")):
            if part is None:
                docs = pa.RecordBatch.from_pylist(list(rows))
                batch_bounds = arrays.run_bounds(
                    np.cumsum(docs["bytes"].to_numpy()) // BATCH_BYTES
                )
                batches = [
                    docs.slice(start, end - start)
                    for start, end in pairwise(batch_bounds)
                ]
                continue
            matcher = make_matcher([(row["item_id"], row["text"]) for row in rows])
            for batch in batches:
                yield from zip(*matcher.matches(batch).values())

    combined_df = texts.unionByName(items, allowMissingColumns=True)
    return map_groups(combined_df, ["block"], ["part"], scan_block, _MATCHES_SCHEMA)


def window_size(shingles: int) -> int:
    """Return the largest window size that fits the shingle count. Sizes grow by about 25% each."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= min(shingles, MAX_WINDOW):
        size = next_size
    return size


def _normalize_text(text: str | None) -> bytes:
    text = text or ""
    if not text.isascii():
        text = _NON_ASCII_PATTERN.sub(r" \1 ", unicodedata.normalize("NFKC", text))
    return text.casefold().encode().translate(_ASCII_PUNCTUATION_TO_SPACE)


@dataclass(frozen=True)
class _Shingles:
    """Shingle hashes and weights by starting word. Text ``i`` spans ``starts[i]:ends[i]``."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str | None], lengths: Sequence[int]
    ) -> Iterator[_Shingles]:
        words = Words.of([_normalize_text(text) for text in texts])
        byte_offsets = arrays.lengths_to_bounds(words.ends - words.starts + 1)
        hashes, starts = words.hashes(), words.bounds[:-1]
        for length in lengths:
            shingle_bytes = byte_offsets[length:] - byte_offsets[:-length]
            weights = np.clip(
                shingle_bytes * _WEIGHT_PER_BYTE / length, 1, MAX_WEIGHT
            ).astype(np.int16)
            ends = np.maximum(starts, words.bounds[1:] - length + 1)
            yield cls(arrays.ngram_hashes(hashes, length), weights, starts, ends)

    def fingerprints(self, start: int, end: int, size: int) -> np.ndarray:
        simhashes = window_fingerprints(
            self.hashes[start:end], self.weights[start:end], [size]
        )
        return simhashes[0, : end - start - size + 1]

    def weighted(self, start: int, end: int) -> dict[int, int]:
        return dict(
            zip(self.hashes[start:end].tolist(), self.weights[start:end].tolist())
        )


class _ItemIndex:
    """An inverted index from shingles to items, prefix-filtered so that no match is missed."""

    def __init__(
        self, shingles: _Shingles, item_indices: Sequence[int], min_similarity: float
    ):
        self._shingles = shingles
        self._min_similarity = min_similarity
        self._wanted = {
            item_idx: shingles.weighted(
                shingles.starts[item_idx], shingles.ends[item_idx]
            )
            for item_idx in item_indices
        }
        frequencies = Counter(
            shingle
            for item_weights in self._wanted.values()
            for shingle in item_weights
        )
        self._filed = defaultdict(list)
        for item_idx, item_weights in self._wanted.items():
            total_weight = remaining_weight = sum(item_weights.values())
            for shingle in sorted(item_weights, key=frequencies.__getitem__):
                self._filed[shingle].append(item_idx)
                remaining_weight -= item_weights[shingle]
                if remaining_weight / total_weight < min_similarity:
                    break
        self._known = np.sort(np.fromiter(frequencies, np.uint64, len(frequencies)))
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True

    def copies(self, corpus: _Shingles) -> Iterator[tuple]:
        """Yield the best match for each matching (text, item) pair.

        Each result is (text index, item index, similarity, start, end), with offsets in shingles.
        """
        hits = np.flatnonzero(self._sieve[corpus.hashes >> (64 - _PREFILTER_BITS)])
        hit_hashes = corpus.hashes[hits]
        hits = hits[
            self._known.take(np.searchsorted(self._known, hit_hashes), mode="clip")
            == hit_hashes
        ]
        text_indices = arrays.segment_indices(corpus.starts, hits)
        in_bounds = hits < corpus.ends[text_indices]
        hits = hits[in_bounds]
        text_indices = text_indices[in_bounds]
        for low, high in pairwise(arrays.run_bounds(text_indices)):
            positions = defaultdict(list)
            for pos, shingle in zip(
                hits[low:high].tolist(), corpus.hashes[hits[low:high]].tolist()
            ):
                positions[shingle].append(pos)
            for item_idx in {
                item_idx
                for shingle in positions
                for item_idx in self._filed.get(shingle, ())
            }:
                if passage := self._best_passage(corpus, positions, item_idx):
                    yield text_indices[low], item_idx, *passage

    def _best_passage(
        self, corpus: _Shingles, positions: dict, item_idx: int
    ) -> tuple | None:
        """Return (similarity, start, end) of the item's best match in one text, or None.

        ``positions`` maps each benchmark shingle found in the text to its offsets in ``corpus``.
        """
        item_weights = self._wanted[item_idx]
        total_weight = sum(item_weights.values())
        shared_shingles = [shingle for shingle in item_weights if shingle in positions]
        if (
            sum(item_weights[shingle] for shingle in shared_shingles) / total_weight
            < self._min_similarity
        ):
            return None
        item_hashes = self._shingles.hashes[
            self._shingles.starts[item_idx] : self._shingles.ends[item_idx]
        ]
        shared_by_pos = {
            pos: shingle for shingle in shared_shingles for pos in positions[shingle]
        }
        for start in positions.get(item_hashes.item(0), ()):
            end = start + len(item_hashes)
            if end - 1 in shared_by_pos and np.array_equal(
                corpus.hashes[start:end], item_hashes
            ):
                return 1.0, start, end

        best = None
        threshold = self._min_similarity
        max_overlap = sum(item_weights[shingle] for shingle in shared_shingles)
        for start, first_shingle in sorted(shared_by_pos.items()):
            # Adding a shared shingle never lowers the similarity, so only try the start of each run.
            if start - 1 not in shared_by_pos:
                seen = set()
                overlap = 0
                union = total_weight
                end = start
                while overlap < max_overlap and max_overlap / union >= threshold:
                    shingle, weight = corpus.hashes.item(end), corpus.weights.item(end)
                    end += 1
                    if shingle in seen:
                        continue
                    seen.add(shingle)
                    if shingle not in item_weights:
                        union += weight
                    elif (overlap := overlap + weight) / union >= threshold:
                        best = (overlap / union, start, end)
                        threshold = math.nextafter(overlap / union, 2)
            if positions[first_shingle][-1] == start:
                max_overlap -= item_weights[first_shingle]
        return best


@dataclass
class _Matcher:
    """Match documents against benchmark items.

    Only the raw items are serialized. Each worker builds the index lazily on first use.
    """

    items: list[tuple[int | None, str]]
    shingle_words: int
    min_similarity: float

    @cached_property
    def _items_by_length(self) -> dict[int, list[int]]:
        """Indices of the items that contain words, grouped by shingle length."""
        groups = defaultdict(list)
        for item_idx, (_, text) in enumerate(self.items):
            if num_words := len(_normalize_text(text).split()):
                groups[min(num_words, self.shingle_words)].append(item_idx)
        return groups

    def _split(self, texts: Sequence[str | None]) -> dict[int, _Shingles]:
        """Shingle the texts at each length needed for verification and fingerprinting."""
        lengths = sorted({_FINGERPRINT_WORDS, *self._items_by_length})
        return dict(zip(lengths, _Shingles.of(texts, lengths)))

    @cached_property
    def _benchmark(self) -> dict[int, _Shingles]:
        return self._split([text for _, text in self.items])

    @cached_property
    def _indexes(self) -> dict[int, _ItemIndex]:
        """One inverted index per shingle length."""
        return {
            length: _ItemIndex(
                self._benchmark[length], item_indices, self.min_similarity
            )
            for length, item_indices in self._items_by_length.items()
        }

    def _distance(
        self, corpus: dict[int, _Shingles], start: int, end: int, item_idx: int
    ) -> int:
        """Return the minimum Hamming distance from a passage's first window to any item window."""
        length = min(_FINGERPRINT_WORDS, end - start)
        item_shingles = self._benchmark[length]
        end = end - length + 1
        item_start = item_shingles.starts[item_idx]
        item_end = item_shingles.ends[item_idx]
        size = window_size(min(end - start, item_end - item_start))
        passage_simhash = corpus[length].fingerprints(start, start + size, size)
        return int(
            np.bitwise_count(
                passage_simhash ^ item_shingles.fingerprints(item_start, item_end, size)
            ).min()
        )

    def matches(self, batch: pa.RecordBatch) -> dict:
        """Return the best passage for each matching (document, item) pair in a batch."""
        corpus = self._split(batch["text"].to_pylist())
        doc_ids = batch["doc_id"].to_pylist()
        rows = []
        for length, index in self._indexes.items():
            for text_idx, item_idx, similarity, start, end in index.copies(
                corpus[length]
            ):
                end = end + length - 1
                text_start = corpus[length].starts.item(text_idx)
                passage = (
                    self._distance(corpus, start, end, item_idx),
                    start - text_start,
                    end - text_start,
                )
                rows.append(
                    (doc_ids[text_idx], self.items[item_idx][0], similarity, *passage)
                )
        column_names = (
            "doc_id",
            "item_id",
            "similarity",
            "distance",
            "first_word",
            "end_word",
        )
        return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}

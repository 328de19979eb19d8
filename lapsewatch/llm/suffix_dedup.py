"""Exact substring deduplication using a distributed merge sort of suffixes.

1. *Sample.* The suffix array is sparse. For each substring of the minimum length, winnowing selects
   one suffix that starts in its first half. Selection depends only on content, so equal substrings
   select suffixes with the same *head*: a prefix of half the minimum length. Suffixes with a unique
   head cannot match and are filtered out.
2. *Sort and shuffle.* Each block sorts its suffixes into one front-coded run per bucket. Suffixes
   are partitioned by head, since only the order among potential matches matters.
3. *Merge.* A loser tree merges each bucket's runs and yields longest common prefix (LCP) lengths.
4. *Mark.* The LCP lengths and the bytes preceding each suffix determine the exact duplicate spans.

Hashes are used only to filter and partition candidates. Matching compares the actual bytes, so the
result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapsewatch.llm import arrays, blocks
from lapsewatch.llm.blocks import BlockedCorpus, flatten_column
from lapsewatch.llm.sorted_runs import front_code, front_decode, merge_runs
from lapsewatch.llm.tasks import select_texts_with_ids
from lapsewatch.llm.words import hash_slices, to_utf8_bytes

_RUNS_SCHEMA = (
    "block int, bucket int, shared array<int>, rest array<binary>, before array<binary>, "
    "position array<int>, settled array<int>"
)
_REPEATS_SCHEMA = "block int, bucket int, start array<int>, end array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, hot_head: int = 16_384
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Returns one row per input row: ``doc_id``, the ``kept``
    UTF-8 bytes (a removal may split a character), ``n_bytes``, ``n_removed`` and the maximal
    ``removed`` spans (zero-based, end-exclusive).

    A head shared by at least ``hot_head`` suffixes is treated as a hot key: each substring that
    selected those suffixes is sorted as its own suffix, spreading the skew across all buckets. This
    affects performance only, not the result.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows match each other
    like any other rows. Rows with a null id are dropped, extra columns are ignored, and empty input
    returns no rows.
    """
    if min_bytes < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    corpus = BlockedCorpus.of(select_texts_with_ids(documents))
    sorter = _SuffixSort(min_bytes, min(hot_head, blocks.MAX_COUNT), corpus.count)
    head_counts = corpus.count_keys(sorter.head_hashes)
    substring_counts = corpus.count_keys(
        sorter.hot_string_hashes, corpus.count_keys(sorter.head_hashes)
    )
    counts = head_counts.withColumn("of_heads", lit(True)).unionByName(
        substring_counts.withColumn("of_heads", lit(False))
    )
    runs = corpus.thinned(
        corpus.visit(counts, sorter.sorted_runs, _RUNS_SCHEMA), _deduplicate_runs
    )
    return corpus.visit(
        blocks.per_bucket(runs, sorter.merge, _REPEATS_SCHEMA),
        _remove_repeats,
        _RESULT_SCHEMA,
    )


def _concat_texts(block: pa.Table) -> tuple[bytes, np.ndarray]:
    texts = to_utf8_bytes(block["text"])
    return b"".join(texts), arrays.lengths_to_bounds([len(text) for text in texts])


class _Entry(NamedTuple):
    """A suffix to shuffle to a bucket, or a confirmed duplicate span of ``settled`` bytes."""

    block: int
    bucket: int
    suffix: bytes
    before: bytes
    position: int
    settled: int = 0

    @classmethod
    def repeat(cls, block: int, start: int, end: int) -> _Entry:
        return cls(block, block, b"", b"", start, end - start)


def _encode_runs(entries: list[_Entry]) -> dict:
    """Encode entries as one sorted, front-coded run per block and bucket."""
    entries = sorted(entries)
    encoded = [
        suffix
        for _, run in groupby(entries, attrgetter("block", "bucket"))
        for suffix in front_code(entry.suffix for entry in run)
    ]

    def get_int_column(name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), entries), np.int32)

    return blocks.group_by_block_and_bucket(
        get_int_column("block"),
        get_int_column("bucket"),
        shared=pa.array([lcp for lcp, _ in encoded], pa.int32()),
        rest=pa.array([remainder for _, remainder in encoded], pa.binary()),
        before=pa.array([entry.before for entry in entries], pa.binary()),
        position=get_int_column("position"),
        settled=get_int_column("settled"),
    )


def _deduplicate_runs(relay: pa.Table) -> dict:
    """Deduplicate suffixes across blocks, recording every copy's span and forwarding only one."""
    routing_keys = (
        blocks.spread(relay, name, "rest").tolist() for name in ("block", "bucket")
    )
    suffixes = front_decode(
        zip(flatten_column(relay, "shared"), flatten_column(relay, "rest"))
    )
    metadata = (
        flatten_column(relay, name).tolist()
        for name in ("before", "position", "settled")
    )
    entries, entries_by_key = [], defaultdict(list)
    for entry in map(_Entry, *routing_keys, suffixes, *metadata):
        if entry.settled:
            entries.append(entry)
        else:
            entries_by_key[entry.bucket, entry.before, entry.suffix].append(entry)
    for (_, left_context, suffix), copies in entries_by_key.items():
        entries.append(copies[0])
        if len(copies) > 1:
            entries += [
                _Entry.repeat(
                    copy.block,
                    copy.position - len(left_context),
                    copy.position + len(suffix),
                )
                for copy in copies
            ]
    return _encode_runs(entries)


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes starting at ``position``, each representing the substrings in ``data[start:end]``."""

    key: np.ndarray
    start: np.ndarray
    position: np.ndarray
    end: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> _Suffixes:
        return _Suffixes(*(column[mask] for column in vars(self).values()))

    def __add__(self, other: _Suffixes) -> _Suffixes:
        return _Suffixes(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def copies(self, data: bytes) -> np.ndarray:
        """Return each distinct byte span's count at its first occurrence, and 0 at later ones."""
        seen: dict[bytes, int] = {}
        substrings = map(data.__getitem__, map(slice, self.start, self.end))
        first_indices = (
            seen.setdefault(substring, index)
            for index, substring in enumerate(substrings)
        )
        return np.bincount(
            np.fromiter(first_indices, np.int64), minlength=len(self.key)
        )


@dataclass(frozen=True)
class _SuffixSort:
    length: int
    hot: int
    buckets: int

    @property
    def reach(self) -> int:
        """Winnowing window size: a substring's sampled suffix starts within this many bytes."""
        return self.length // 2

    def _sampled(self, data: bytes, bounds: np.ndarray) -> _Suffixes:
        valid_starts = arrays.window_fits_mask(bounds, self.length)
        positions, first_starts, last_starts = arrays.winnow(
            arrays.sliding_uint64(data), self.reach, valid_starts
        )
        head_hashes = hash_slices(
            data, positions, positions + self.length - self.reach + 1
        )
        return _Suffixes(
            head_hashes, first_starts, positions, last_starts + self.length
        )

    def _one_by_one(self, data: bytes, suffixes: _Suffixes) -> _Suffixes:
        """Expand sampled suffixes into one suffix per substring, keyed by the substring's hash."""
        starts = arrays.concat_ranges(
            suffixes.start, suffixes.end - self.length - suffixes.start + 1
        )
        return _Suffixes(
            hash_slices(data, starts, starts + self.length),
            starts,
            starts,
            starts + self.length,
        )

    def head_hashes(self, block: pa.Table) -> np.ndarray:
        """Return the hash of each sampled suffix's head."""
        return self._sampled(*_concat_texts(block)).key

    def hot_string_hashes(self, block: pa.Table, head_counts: pa.Table) -> np.ndarray:
        """Return the hash of each substring whose sampled suffix has a hot head."""
        if not (flatten_column(head_counts, "count") >= self.hot).any():
            return np.empty(0, np.uint64)
        data, bounds = _concat_texts(block)
        sampled = self._sampled(data, bounds)
        hot_suffixes = sampled[
            blocks.lookup_hash_counts(sampled.key, head_counts, self.buckets)
            >= self.hot
        ]
        return self._one_by_one(data, hot_suffixes[hot_suffixes.copies(data) > 0]).key

    def _worth_sorting(
        self, data: bytes, bounds: np.ndarray, counts: pa.Table
    ) -> tuple[_Suffixes, _Suffixes]:
        """Return the distinct candidate suffixes and the suffixes duplicated within the block."""
        is_head = pc.field("of_heads")
        sampled = self._sampled(data, bounds)
        head_counts = blocks.lookup_hash_counts(
            sampled.key, counts.filter(is_head), self.buckets
        )
        candidates = sampled[head_counts > 1]
        is_hot = head_counts[head_counts > 1] >= self.hot
        copy_counts = candidates.copies(data)
        expanded = self._one_by_one(data, candidates[is_hot & (copy_counts > 0)])
        expanded = expanded[
            blocks.lookup_hash_counts(
                expanded.key, counts.filter(~is_head), self.buckets
            )
            > 1
        ]
        expanded_counts = expanded.copies(data)
        return (
            candidates[~is_hot & (copy_counts > 0)] + expanded[expanded_counts > 0],
            candidates[copy_counts != 1] + expanded[expanded_counts != 1],
        )

    def sorted_runs(self, block: pa.Table, counts: pa.Table) -> dict:
        """Sort a block's suffixes into one front-coded run per bucket."""
        data, bounds = _concat_texts(block)
        suffixes, duplicates = self._worth_sorting(data, bounds, counts)
        buckets = blocks.hash_to_bucket(suffixes.key, self.buckets)
        locations = np.stack(
            [buckets, suffixes.start, suffixes.position, suffixes.end], 1
        ).tolist()
        block_id = block["block"][0].as_py()
        entries = [
            _Entry(block_id, bucket, data[pos:end], data[start:pos], pos)
            for bucket, start, pos, end in locations
        ]
        spans = zip(*arrays.merge_spans(bounds, duplicates.start, duplicates.end))
        return _encode_runs(
            entries + [_Entry.repeat(block_id, *span) for span in spans]
        )

    def merge(self, bucket: pa.Table) -> dict:
        """Merge a bucket's runs and return the duplicate span around each matching suffix."""
        run_lcp = flatten_column(bucket, "shared")
        remainders = flatten_column(bucket, "rest")
        offsets = arrays.lengths_to_bounds(
            pc.list_value_length(bucket["rest"]).to_numpy()
        )
        runs = [
            zip(run_lcp[a:b].tolist(), remainders[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]
        run_indices, lcp = np.fromiter(
            merge_runs(runs), (np.int64, 2), len(remainders)
        ).T
        order = np.argsort(np.argsort(run_indices, kind="stable"))

        lengths = run_lcp + pc.binary_length(pc.list_flatten(bucket["rest"])).to_numpy()
        left, right = self._matched(
            lcp, lengths[order], flatten_column(bucket, "before")[order]
        )
        right += flatten_column(bucket, "settled")[order]
        positions = flatten_column(bucket, "position")[order]
        has_match = right > 0
        return blocks.route_to_blocks(
            bucket,
            blocks.spread(bucket, "block", "rest")[order][has_match],
            start=(positions - left)[has_match],
            end=(positions + right)[has_match],
        )

    def _matched(
        self, lcp: np.ndarray, lengths: np.ndarray, left_contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far matches extend left and right of each sorted suffix, or 0 if unmatched.

        Two substrings are equal if their suffixes share a sufficiently long LCP interval in the
        merged order, and their reversed left contexts also share one in their own sort order.
        """
        reversed_contexts = [context[::-1] for context in left_contexts]
        order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
        context_lcp = np.array(
            [length for length, _ in front_code(reversed_contexts[i] for i in order)]
        )
        rank = np.argsort(order)
        context_lengths = np.array([len(context) for context in reversed_contexts])

        left_extents, right_extents = np.zeros((2, len(lengths)), np.int64)
        for left in range(self.reach):
            right = self.length - left
            eligible = np.flatnonzero((context_lengths >= left) & (lengths >= right))
            suffix_groups = np.cumsum(lcp < right)[eligible]
            context_groups = np.cumsum(context_lcp < left)[rank[eligible]]
            substring_ids = arrays.factorize(suffix_groups << 32 | context_groups)
            matched = eligible[np.bincount(substring_ids)[substring_ids] > 1]
            left_extents[matched] = left
            right_extents[matched] = np.maximum(right_extents[matched], right)
        return left_extents, right_extents


def _remove_repeats(block: pa.Table, repeats: pa.Table) -> dict:
    texts = to_utf8_bytes(block["text"])
    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    starts, ends = arrays.merge_spans(
        bounds, flatten_column(repeats, "start"), flatten_column(repeats, "end")
    )
    removed_spans = blocks.spans_by_text(bounds, starts, ends)
    return {
        "doc_id": block["doc_id"],
        "kept": pa.array(blocks.remove_spans(texts, removed_spans), pa.binary()),
        "n_bytes": np.diff(bounds),
        "n_removed": np.bincount(
            arrays.segment_indices(bounds, starts), ends - starts, len(texts)
        ),
        "removed": removed_spans,
    }

"""Sliding-window SimHash fingerprints and an index for exact Hamming-radius search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lapsewatch.llm import arrays

# These limits keep a chunk's prefix sums within 16 bits and small enough for the CPU cache.
MAX_WEIGHT = 7
MAX_WINDOW = 512
_CHUNK_SIZE = 2048
_BLOCKS, _BLOCK_VALUES = 4, 2**16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> np.ndarray:
    """Return the weighted SimHash for each window size and start, or 0 if the window does not fit.

    A bit is set if the hashes with that bit set have more total weight than the rest. Per-bit
    prefix sums are shared across sizes, so each window costs one comparison regardless of length.
    """
    fingerprints = np.zeros((len(window_sizes), len(hashes)), np.uint64)
    weights = weights.astype(np.int16)
    for offset in range(0, len(hashes), _CHUNK_SIZE):
        chunk = slice(offset, offset + _CHUNK_SIZE + max(window_sizes) - 1)
        bits = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64)
        prefix_sums = np.zeros((len(bits) + 1, 64), np.int16)
        prefix_sums[1:] = bits
        # No sum overflows its 16-bit lane, so four can be processed at once as a 64-bit integer.
        lanes = prefix_sums[1:].view(np.uint64)
        lanes *= 2 * weights[chunk, None].astype(np.uint64)
        np.cumsum(lanes, axis=0, out=lanes)
        prefix_sums[1:] -= np.cumsum(weights[chunk], dtype=np.int16)[:, None]
        for row, size in zip(fingerprints, window_sizes):
            packed = np.packbits(prefix_sums[size:] > prefix_sums[:-size]).view(
                np.uint64
            )[:_CHUNK_SIZE]
            row[offset : offset + len(packed)] = packed
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block.
    Each fingerprint is indexed under every block value within that distance of its own, so a search
    needs only four lookups and has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            starts = arrays.lengths_to_bounds(counts).astype(np.int32)
            self._tables.append((counts > 0, starts, counts, postings))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (distance, query index, fingerprint index) rows, one per matching block."""
        matches = []
        for block, (has_key, starts, counts, postings) in zip(
            _split_fingerprints(queries), self._tables
        ):
            hits = np.flatnonzero(has_key.take(block))
            keys = block.take(hits)
            hit_counts = counts.take(keys)
            query_ids = np.repeat(hits, hit_counts)
            candidate_ids = postings[
                arrays.concat_ranges(starts.take(keys), hit_counts)
            ]
            distances = np.bitwise_count(
                queries.take(query_ids) ^ self._prints.take(candidate_ids)
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            matches.append(
                np.stack(
                    [
                        distances[in_radius],
                        query_ids[in_radius],
                        candidate_ids[in_radius],
                    ],
                    axis=1,
                )
            )
        return np.concatenate(matches)


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T

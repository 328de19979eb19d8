"""Vectorized NumPy helpers for batches of concatenated texts.

``bounds`` always contains the start offset of each text, followed by the end offset of the last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Number of values processed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def window_fits_mask(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions whose ``window_size`` items lie within a single text."""
    lengths = np.diff(bounds)
    window_counts = np.maximum(lengths - window_size + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.stack([window_counts, lengths - window_counts], 1).ravel(),
    )


def winnow(
    ngrams: np.ndarray, window_size: int, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the leftmost minimum hash in each window of ``window_size`` n-grams (winnowing).

    Only windows starting where ``start_mask`` is true are considered. The selection depends only on
    the window's contents, so identical passages select the same relative offset. Returns the
    selected positions and, for each, the start of the first and last window that selected it.
    """
    chunk_results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(start_mask), _CHUNK_SIZE):
        window_starts = np.flatnonzero(start_mask[offset : offset + _CHUNK_SIZE])
        minima = (
            ngrams[offset : offset + _CHUNK_SIZE + window_size - 1] * _GOLDEN
        ) & ~LOW_32_BITS_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered_width = 1
        while covered_width < window_size:
            step = min(covered_width, window_size - covered_width)
            minima = np.minimum(minima[:-step], minima[step:])
            covered_width += step
        minimizers = minima[window_starts]
        runs = run_bounds(minimizers)
        positions = (minimizers[runs[:-1]] & LOW_32_BITS_MASK).astype(np.int64)
        chunk_results.append(
            offset
            + np.stack(
                [positions, window_starts[runs[:-1]], window_starts[runs[1:] - 1]]
            )
        )
    return tuple(np.concatenate(chunk_results, axis=1))


def merge_spans(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        np.diff(segment_indices(bounds, starts)) > 0
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]

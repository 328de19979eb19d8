"""An R-tree over count vectors for candidate generation in set similarity search.

Each set is mapped to a point by hashing its elements into buckets and counting them per bucket. The
overlap of two sets is at most the sum of the element-wise minima of their vectors, so the upper
corner of a bounding box gives an upper bound for every point inside it. See Zhang et al.,
"A Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from __future__ import annotations

import numpy as np

_FANOUT = 16


def count_vector(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count the hashes in each bucket, using the smallest dtype that fits the counts."""
    counts = np.bincount(
        (hashes % np.uint64(num_buckets)).view(np.int64), minlength=num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Return whether Jaccard similarity is at least ``threshold_pct``, using integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting the widest dimension at a multiple of the node size."""
    if len(indices) <= _FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, subset)
            for subset in (indices[:split], indices[split:])
        ]
    )


class CountTree:
    """A packed R-tree. Each node stores its bounding box's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([points, sizes]), np.arange(len(points))
        )
        corners = points[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(corners, min_sizes)]
        while len(corners) > _FANOUT:
            node_starts = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, node_starts)
            min_sizes = np.minimum.reduceat(min_sizes, node_starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, query: np.ndarray, query_size: int, threshold_pct: int
    ) -> np.ndarray:
        """Return the indices of points that survive pruning, by descending overlap upper bound."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlap = np.minimum(corners[nodes], query).sum(axis=1, dtype=np.int64)
            is_candidate = meets_jaccard_threshold(
                overlap,
                query_size,
                np.maximum(min_sizes[nodes], overlap),
                threshold_pct,
            )
            nodes = nodes[is_candidate]
            overlap = overlap[is_candidate]
        return self._order[nodes[np.argsort(-overlap, kind="stable")]]

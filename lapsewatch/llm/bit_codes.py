"""Binary quantization of randomly rotated vectors, for estimating inner products with error bounds.

Follows Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_QUERY_BITS = 4


@lru_cache(maxsize=4)
def rotation(dimensions: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random orthonormal map that preserves inner products.

    The output dimension is rounded up to a multiple of 64 so that codes fill whole 64-bit words.
    """
    num_bits = -(-max(dimensions, min_bits) // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass(frozen=True)
class QueryCode:
    """A rotated query quantized to ``low + step * level``, with the levels packed in bit planes."""

    planes: np.ndarray
    low: float
    step: float
    total: float

    @classmethod
    def of(cls, rotated: np.ndarray) -> QueryCode:
        """Quantize a rotated unit vector."""
        low = rotated.min()
        step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        planes = _pack_bits(
            levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1
        )
        return cls(planes, low, step, low * len(levels) + step * levels.sum())


@dataclass(frozen=True)
class BitCodes:
    """Sign bits of rotated vectors, one column of ``words`` per vector, with correction factors.

    ``scale`` converts a sum of signed query coordinates into an unbiased estimate, and ``error``
    bounds that estimate's standard deviation for a unit query. ``ones`` is the popcount of each
    code.
    """

    words: np.ndarray
    ones: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> BitCodes:
        """Encode the rows of a matrix."""
        num_bits = rotated.shape[1]
        squared_norms = np.einsum("nd,nd->n", rotated, rotated)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        return cls(
            _pack_bits(rotated > 0).T.copy(), (rotated > 0).sum(axis=1), scale, error
        )

    def inner_products(self, query: QueryCode) -> np.ndarray:
        """Estimate each vector's inner product with the query using per-bit-plane popcounts."""
        popcounts = np.bitwise_count(query.planes[:, :, None] & self.words).sum(
            axis=1, dtype=np.int32
        )
        level_sums = sum(
            popcount << bit_index for bit_index, popcount in enumerate(popcounts)
        )
        return self.scale * (
            2 * (query.step * level_sums + query.low * self.ones) - query.total
        )

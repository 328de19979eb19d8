"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert Curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates.

    Coordinates must be less than ``2 ** bits``, and keys are limited to 63 bits. Cells with
    consecutive keys are spatially adjacent.
    """
    axes = cells.T.astype(np.int64)
    # From the most significant bit down, invert or swap the lower bits to orient each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the key's Gray code, so decode them while interleaving.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys

"""Hilbert curve indexing in any number of dimensions, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of grid coordinates below ``2**bits``.

    Consecutive indices map to adjacent grid cells, so a contiguous key range covers a compact region.
    ``bits`` must be at most 8. The last byte is zero-padded, which preserves the sort order.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    for level in reversed(range(1, bits)):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            # Undo the reflection or axis swap that the curve applies within the cell at this level.
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.vstack([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )

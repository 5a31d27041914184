"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    Consecutive keys map to adjacent cells. Each coordinate has ``bits`` bits, and a row may have at
    most 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
            axis ^= swap_bits

    # After undoing the rotations and reflections, the interleaved bits are the key's Gray code.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys

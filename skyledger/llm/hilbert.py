"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of integer coordinates below ``2 ** bits``.

    Consecutive keys map to adjacent cells. ``bits`` times the dimension count must be below 64.
    """
    axes = list(coordinates.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    # The interleaved bits are Gray-coded, so decode them to get the key.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys

"""Hilbert curve sort keys in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return a byte key for each row of ``cells``, whose coordinates must be below both ``2**bits`` and 256.

    Sorting by key gives Hilbert curve order, in which consecutive cells always share a face.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    level_masks = [np.uint8(1 << level) for level in reversed(range(1, bits))]
    # Each level rotates and reflects the finer ones, so the curve enters each subcube next to its previous exit.
    for mask in level_masks:
        for axis in axes:
            is_upper = (axis & mask) > 0
            swap_bits = np.where(is_upper, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_upper, mask - 1, swap_bits)
            axis ^= swap_bits
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    carry = np.zeros(len(cells), np.uint8)
    for mask in level_masks:
        carry ^= ((axes[-1] & mask) > 0) * (mask - 1)
    axes ^= carry
    interleaved_bits = np.concatenate(
        [axes >> level & 1 for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(np.packbits(interleaved_bits, axis=0).T)

"""Hilbert curve index of points on a grid, vectorised over points."""

from __future__ import annotations

import numpy as np


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of each row of ``points``.

    ``points`` holds whole numbers below ``2**bits``, one column per dimension; the index takes
    ``bits * dimensions`` bits, at most 63. Neighbours on the curve are neighbours on the grid.
    The transform is Skilling's (AIP Conference Proceedings 707, 2004).
    """
    axes = np.array(points, dtype=np.int64).T.copy()
    dims = len(axes)
    if bits * dims > 63:
        raise ValueError("bits times dimensions must not exceed 63")
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            inverted = (axes[d] & bit) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(inverted, low, swap)
            axes[d] ^= swap
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[dims - 1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    index = np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((axes[d] >> level) & 1)
    return index

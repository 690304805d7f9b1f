"""Positions on a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np

from tillroll.session import ship_with_tasks


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of integer points, given as (points, dimensions).

    Coordinates are below 2**bits, and bits * dimensions is at most 63.
    Neighbours on the curve are neighbours in space.
    """
    x = [column.astype(np.int64) for column in cells.T]
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for k in range(len(x)):
            high = (x[k] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
        step >>= 1
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for column in x:
            keys = (keys << 1) | (((column ^ turn) >> b) & 1)
    return keys


ship_with_tasks(__name__)

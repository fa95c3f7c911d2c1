"""Nearest points of the E8 lattice, for hashing projected vectors."""

from __future__ import annotations

import numpy as np


def _even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest and second nearest point with whole coordinates of even sum."""
    near = np.round(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=-1)
    step = np.where(off < 0, -1.0, 1.0)
    rows = np.arange(len(x))
    odd = near.sum(axis=-1) % 2 != 0
    worst, next_worst = order[:, 0], order[:, 1]
    # An odd sum is mended where it costs least; the next best choice differs in one more place.
    first = near.copy()
    first[rows[odd], worst[odd]] += step[odd, worst[odd]]
    second = near.copy()
    second[rows, next_worst] += step[rows, next_worst]
    second[rows[~odd], worst[~odd]] += step[~odd, worst[~odd]]
    return first, second


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of eight numbers, then three near neighbours of it.

    E8 is the points with even sum whose coordinates are all whole or all half
    numbers. The result holds doubled coordinates, so that all are whole:
    rows x 4 x 8, by rising distance.
    """
    points = np.stack([*_even(x), *(p + 0.5 for p in _even(x - 0.5))], axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(axis=-1), axis=1, kind="stable")
    return (2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)

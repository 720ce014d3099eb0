"""Cumulative-link (ordinal logistic) regression on sparse features."""

from __future__ import annotations

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)) without overflow."""
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def fit_cumulative_link(
    grades: np.ndarray, levels: int, rows: np.ndarray, columns: np.ndarray, width: int, penalty: float, turns: int, values: np.ndarray | None = None, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the highest cumulative-link likelihood less an L1 penalty.

    ``grades`` run from 0 to ``levels - 1``; two levels make it a logistic
    regression.  Features are sparse: the entry at ``rows``, ``columns`` is 1
    or the one in ``values``.  Accelerated proximal steps run on features of
    unit size, so that rare and common ones are penalised alike.  With
    ``rising``, no weight falls below zero.
    """
    count = len(grades)
    entries = np.ones(len(rows)) if values is None else values
    size = np.sqrt(np.bincount(columns, weights=entries**2, minlength=width) / count)
    size[size == 0] = 1
    scale = entries / size[columns]

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=weights[columns] * scale, minlength=count)

    def back(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, weights=values[rows] * scale, minlength=width) / count

    probe = np.ones(width)
    for _ in range(20):
        probe = back(scores(probe / max(np.linalg.norm(probe), 1e-9)))
    step = 1 / (1 + np.linalg.norm(probe) / 4)
    weights, thresholds, speed = np.zeros(width), np.arange(levels - 1, dtype=float), 1.0
    ahead = weights
    for _ in range(turns):
        level = scores(ahead)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = (logistic(bounds[grades + k] - level) for k in (1, 0))
        share = np.maximum(upper - lower, 1e-9)
        moved = ahead + step * back(upper + lower - 1)
        moved = np.where(rising & (moved < 0), 0, np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0))
        up, down = upper * (1 - upper) / share, lower * (1 - lower) / share
        rise = [up[grades == k].sum() - down[grades == k + 1].sum() for k in range(levels - 1)]
        thresholds = np.maximum.accumulate(thresholds + np.array(rise) / count)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, weights, speed = moved + (speed - 1) / faster * (moved - weights), moved, faster
    return weights / size, thresholds

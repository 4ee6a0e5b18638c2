"""Weighted k-means on one small array of points, run inside a task."""

import numpy as np


def fit_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` centres for distinct ``points``.

    The start is found by repeatedly halving the most scattered cluster, so it needs no randomness.
    The centres are then moved for as long as that brings the points closer to them.
    """
    labels = np.zeros(len(points), dtype=np.intp)
    for new in range(1, min(k, len(points))):
        offsets = points - _cluster_means(points, weights, labels)[labels]
        scatter = np.column_stack(
            [np.bincount(labels, weights * axis**2) for axis in offsets.T]
        )
        widest, axis = np.unravel_index(scatter.argmax(), scatter.shape)
        side = points[:, axis][labels == widest]
        labels[
            (labels == widest)
            & (points[:, axis] > _split_threshold(side, weights[labels == widest]))
        ] = new
    lowest = np.inf
    while True:
        centres = _cluster_means(points, weights, labels)
        squares = sum((points[:, [axis]] - centres[:, axis]) ** 2 for axis in (0, 1))
        scatter = (weights * squares.min(axis=1)).sum()
        if scatter >= lowest:
            return centres
        lowest, nearest = scatter, squares.argmin(axis=1)
        labels = np.cumsum(np.bincount(nearest) > 0)[nearest] - 1


def _cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    sums = np.column_stack([np.bincount(labels, weights * axis) for axis in points.T])
    return sums / np.bincount(labels, weights)[:, None]


def _split_threshold(values: np.ndarray, weights: np.ndarray) -> float:
    """The mean, moved if rounding would leave nothing on one of its sides."""
    highest_cut = np.nextafter(values.max(), -np.inf)
    return min(max(np.average(values, weights=weights), values.min()), highest_cut)

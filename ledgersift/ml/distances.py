"""NumPy helpers for Euclidean distances within a batch. This module is pickled by value with each Spark task."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

_MAX_DISTANCES_PER_BATCH = 4_000_000


def to_matrix(vectors, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list and ``width`` columns."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, width)


def between(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Euclidean distance between ``left`` and ``right``."""
    return np.linalg.norm(left - right, axis=1)


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the indexes of each query's ``k`` nearest points, or of all points if there are fewer."""
    if k >= len(points):
        return np.tile(np.arange(len(points), dtype=np.int32), (len(queries), 1))

    half_squared_norms = (points**2).sum(axis=1) / 2
    neighbours = np.empty((len(queries), k), dtype=np.int32)
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(points))
    for start in range(0, len(queries), batch_size):
        # This differs from half the squared distance only by a constant per query.
        scores = half_squared_norms - queries[start : start + batch_size] @ points.T
        nearest = (
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argpartition(k, axis=1)
        )
        neighbours[start : start + batch_size] = nearest[:, :k]
    return neighbours

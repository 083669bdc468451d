"""Vectorised decision tree traversal with NumPy.

This is the only model code that runs on executors. It imports nothing from the package, so Spark can
pickle it by value with each task and the library does not need to be installed on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Each child, ``low`` (left) or ``high`` (right), is another split or a leaf index."""

    column: int
    threshold: float
    low: Split | int
    high: Split | int


class CompiledTree(NamedTuple):
    """A tree with each leaf's log-odds (``values``) and the feature contributions along its path (``credits``)."""

    root: Split | int
    values: np.ndarray
    credits: np.ndarray | None

    def exits(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the leaf index for each row. NaN inputs take the ``low`` branch."""
        index_dtype = np.int8 if len(self.values) <= np.iinfo(np.int8).max else np.int32

        # Evaluating every split on whole columns with int8 indices is much faster than row-by-row traversal.
        def traverse(node: Split | int) -> np.ndarray:
            if isinstance(node, int):
                return index_dtype(node)
            low = traverse(node.low)
            high = traverse(node.high)
            return low + (columns[node.column] > node.threshold) * (high - low)

        return traverse(self.root)


def to_numpy_columns(arrays) -> list[np.ndarray]:
    """Convert Arrow arrays of doubles to NumPy arrays, mapping null to NaN."""
    return [array.to_numpy(zero_copy_only=False) for array in arrays]


def predict_margins(
    trees: Sequence[CompiledTree], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's log-odds. Trees are summed in a fixed order, so rows with the same leaves tie exactly."""
    margins = np.zeros(len(columns[0]))
    for tree in trees:
        margins += tree.values.take(tree.exits(columns))
    return margins


def compute_contributions(
    trees: Sequence[CompiledTree], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each feature's contribution to the log-odds, as an array of shape (rows, features)."""
    contributions = np.zeros((len(columns[0]), len(columns)))
    for tree in trees:
        contributions += tree.credits.take(tree.exits(columns), axis=0)
    return contributions


def compute_staged_loss_sums(
    trees: Sequence[CompiledTree], columns: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the log loss (natural log), summed over all rows, after each successive tree."""
    margins = np.zeros(len(labels))
    sign = np.where(labels == 1, -1.0, 1.0)
    losses = np.empty(len(trees))
    for i, tree in enumerate(trees):
        margins += tree.values.take(tree.exits(columns))
        losses[i] = np.logaddexp(0.0, sign * margins).sum()
    return losses

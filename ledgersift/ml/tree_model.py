"""Common representation of imported and newly trained boosted tree models."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from ledgersift.ml.tree_walk import Split, CompiledTree

DEFAULT_THRESHOLD = 0.5
ROOT_NODE_NO = 1


class Node(NamedTuple):
    """A tree node and its log-odds. From node n, inputs above ``split_value`` go to 2n + 1 and all others to 2n."""

    feature: str | None
    split_value: float | None
    node_value: float


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble, keyed by tree number. Trees after ``best_iteration`` are stored but not used.

    ``offered`` lists the columns the model may read. If it is None, any column of the input may be read.
    """

    feature_names: Sequence[str]
    trees: Mapping[int, Tree]
    best_iteration: int | None = None
    threshold: float = DEFAULT_THRESHOLD
    model_id: int = 1
    name: str | None = None
    offered: frozenset[str] | None = None

    def aligned_to(self, feature_columns: Iterable[str]) -> TreeModel:
        """Return a copy restricted to ``feature_columns``.

        All other inputs are treated as 0, even if label columns with the same names are joined later.
        """
        return replace(self, offered=frozenset(feature_columns))

    def input_columns(self) -> list[str | None]:
        """Return the input column for each of the ``tested_features``, or None where it is unavailable."""
        return [
            name if self.offered is None or name in self.offered else None
            for name in self.tested_features()
        ]

    def scoring_trees(self) -> dict[int, Tree]:
        """Return the trees used for scoring, ordered by tree number."""
        last_tree_no = math.inf if self.best_iteration is None else self.best_iteration
        return {
            tree_no: self.trees[tree_no]
            for tree_no in sorted(self.trees)
            if tree_no <= last_tree_no
        }

    def cut_after(self, last_tree_no: int) -> TreeModel:
        """Return a copy truncated after tree ``last_tree_no``."""
        trees = {
            tree_no: tree
            for tree_no, tree in self.trees.items()
            if tree_no <= last_tree_no
        }
        return replace(self, trees=trees, best_iteration=last_tree_no)

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature across the scoring trees."""
        nodes = (
            node for tree in self.scoring_trees().values() for node in tree.values()
        )
        return Counter(node.feature for node in nodes if node.feature is not None)

    def tested_features(self) -> list[str]:
        """Return the sorted names of the features that the scoring trees split on."""
        return sorted(self.split_counts())

    def walkable_trees(
        self, input_names: Sequence[str], with_credits: bool = False
    ) -> list[CompiledTree]:
        """Compile the scoring trees for the column order in ``input_names``.

        ``with_credits`` keeps the feature contributions, which are only needed for explanations.
        """
        trees = [
            _compile_tree(tree, input_names) for tree in self.scoring_trees().values()
        ]
        return (
            trees if with_credits else [tree._replace(credits=None) for tree in trees]
        )


def _compile_tree(tree: Tree, input_names: Sequence[str]) -> CompiledTree:
    """Compile a tree for batch scoring. Missing nodes score 0, and a split without a value sends all rows left."""
    leaf_values, leaf_contributions = [], []

    def visit(node_no: int, contributions: np.ndarray) -> Split | int:
        node = tree.get(node_no)
        if node is None or node.feature is None:
            leaf_values.append(node.node_value if node else 0.0)
            leaf_contributions.append(contributions)
            return len(leaf_values) - 1

        column_index = input_names.index(node.feature)
        children = []
        for child_no in (2 * node_no, 2 * node_no + 1):
            child_contributions = contributions.copy()
            if child_no in tree:
                child_contributions[column_index] += (
                    tree[child_no].node_value - node.node_value
                )
            children.append(visit(child_no, child_contributions))
        return Split(
            column_index,
            math.inf if node.split_value is None else node.split_value,
            *children,
        )

    root = visit(ROOT_NODE_NO, np.zeros(len(input_names)))
    return CompiledTree(root, np.array(leaf_values), np.array(leaf_contributions))

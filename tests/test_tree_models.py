import numpy as np
import pytest

from ledgersift.ml import model_store, tree_walk
from ledgersift.ml.diagnostics import compute_model_disagreement
from ledgersift.ml.scoring import (
    attach_scores,
    score,
    score_roster_accounts,
    top_feature_contributions,
)
from ledgersift.ml.tree_model import Node, TreeModel
from ledgersift.sources.tabular import create_local_df

STUMP_MODEL = TreeModel(
    ["size"],
    {
        1: {
            1: Node("size", 10.0, 0.0),
            2: Node(None, None, -2.0),
            3: Node(None, None, 2.0),
        }
    },
    threshold=0.35,
)


def generate_random_tree(rng, depth):
    """Generate a random tree that may have missing nodes and null split values."""
    tree = {}
    for node_id in range(1, 2 ** (depth + 1)):
        feature = (
            rng.choice(["a", "b", "c"])
            if node_id < 2 ** depth and rng.random() < 0.97
            else None
        )
        if rng.random() < 0.98:
            tree[node_id] = Node(
                feature, rng.normal() if rng.random() < 0.95 else None, rng.normal()
            )
    return tree


def predict_tree(tree, row):
    node_id = 1
    while node_id in tree and tree[node_id].feature:
        feature, split_value, _ = tree[node_id]
        node_id = 2 * node_id + int(
            split_value is not None and row[feature] > split_value
        )
    return tree[node_id].node_value if node_id in tree else 0.0


def test_vectorized_prediction_matches_row_by_row_traversal():
    rng = np.random.default_rng(1)
    feature_names = ["a", "b", "c"]
    model = TreeModel(
        feature_names,
        {tree_no: generate_random_tree(rng, tree_no % 10) for tree_no in range(1, 31)},
    )
    columns = np.where(rng.random((3, 200)) < 0.1, np.nan, rng.normal(size=(3, 200)))
    expected = [
        sum(
            predict_tree(tree, dict(zip(feature_names, row)))
            for tree in model.trees.values()
        )
        for row in columns.T
    ]
    np.testing.assert_allclose(
        tree_walk.predict_margins(model.walkable_trees(feature_names), list(columns)),
        expected,
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "{}",
        "{",
        "[1]",
        '"x"',
        '{"best_threshold": "0.3"}',
        '{"best_threshold": true}',
    ],
)
def test_parse_threshold_returns_default_for_invalid_input(text):
    assert model_store.parse_threshold(text) == 0.5


def test_threshold_save_load_round_trip(spark, tmp_path):
    assert model_store.load_threshold(spark, tmp_path / "threshold.json") == 0.5
    model_store.save_threshold(spark, 0.35, tmp_path / "threshold.json")
    assert model_store.load_threshold(spark, tmp_path / "threshold.json") == 0.35


def test_model_save_load_round_trip(spark, tmp_path):
    model_store.save_model(spark, STUMP_MODEL, tmp_path)
    assert model_store.load_models(spark, tmp_path) == [STUMP_MODEL]


def test_attach_scores_preserves_roster_rows_and_columns(spark):
    features_df = create_local_df(
        spark, [("a", 18), ("b", 0)], "acct_id string, size int"
    )
    roster_df = create_local_df(
        spark,
        [
            ("1", " a", "old", "0"),
            ("2", "A", "old", "1"),
            ("3", "A", None, None),
            ("4", None, "old", "7.0"),
        ],
        "`line.no` string, acct string, Probability string, label string",
    )
    scored_df = attach_scores(
        roster_df, score_roster_accounts(roster_df, features_df, STUMP_MODEL)
    )
    assert scored_df.columns == [
        "line.no",
        "acct",
        "probability",
        "label",
        "is_imputed",
    ]
    assert [
        (row.acct, round(row.probability, 2), row.label)
        for row in sorted(scored_df.collect())
    ] == [
        ("a", 0.88, 1),
        ("a", 0.12, 0),
        ("a", 0.12, 0),
        (None, 0.0, 7),
    ]


def test_empty_model_scores_one_half_and_has_no_feature_contributions(spark):
    features_df = create_local_df(spark, [("a", 1)], "acct_id string, alert_flag int")
    empty_model = TreeModel([], {})
    roster_df = create_local_df(spark, [("a",), ("b",)], "acct string")
    assert sorted(
        score_roster_accounts(roster_df, features_df, empty_model).collect()
    ) == [("a", 0.5, 1, False), ("b", 0.5, 1, True)]
    assert (
        top_feature_contributions(
            score(features_df, empty_model), empty_model
        ).collect()
        == []
    )
    assert compute_model_disagreement(features_df, [empty_model]).collect() == []

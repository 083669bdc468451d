"""Persistence for tree models and decision thresholds.

A model folder contains two tables: ``risk_models`` with one row per model, and ``tree_nodes`` with one
row per node. Unlike a pickle, they can be queried, and loading them does not execute arbitrary code.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgersift.ml.tree_model import DEFAULT_THRESHOLD, Node, TreeModel
from ledgersift.sources import files
from ledgersift.sources.tabular import create_local_df

MODELS_TABLE = "risk_models.parquet"
NODES_TABLE = "tree_nodes.parquet"
MODELS_SCHEMA = (
    "model_id bigint, model_name string, feature_names array<string>, best_iteration int, "
    "threshold_json string"
)
NODES_SCHEMA = "model_id bigint, tree_no int, node_no int, feature string, split_value double, node_value double"
THRESHOLD_KEY = "best_threshold"

# Loaded models are shipped to every task. The largest model that training can produce has 250,000 nodes.
MAX_LOADED_ROWS = 2_000_000


def parse_threshold(text: str | None) -> float:
    """Parse ``best_threshold`` from a JSON object, returning the default if it is missing or invalid."""
    try:
        value = json.loads(text, parse_int=float)[THRESHOLD_KEY]
    except (TypeError, ValueError, KeyError):
        return DEFAULT_THRESHOLD
    return (
        value
        if isinstance(value, float) and math.isfinite(value)
        else DEFAULT_THRESHOLD
    )


def threshold_json(threshold: float) -> str:
    """Serialise a threshold as the JSON content of a threshold file."""
    return json.dumps({THRESHOLD_KEY: threshold}, indent=2)


def save_threshold(spark: SparkSession, threshold: float, path: str) -> None:
    """Write or overwrite a threshold file."""
    files.write_text(spark, path, threshold_json(threshold))


def load_threshold(spark: SparkSession, path: str) -> float:
    """Read a threshold file, defaulting to 0.5 if the file or key is missing."""
    return parse_threshold(files.read_text(spark, path))


def save_model(spark: SparkSession, model: TreeModel, folder: str) -> None:
    """Overwrite a model folder with one model. The models table stays empty until all tree nodes are written."""
    node_rows = [
        (model.model_id, tree_no, node_no, *node)
        for tree_no, tree in model.trees.items()
        for node_no, node in tree.items()
    ]
    model_row = (
        model.model_id,
        model.name,
        list(model.feature_names),
        model.best_iteration,
        threshold_json(model.threshold),
    )

    def write_table(table: str, rows: list[tuple], schema: str) -> None:
        create_local_df(spark, rows, schema).write.mode("overwrite").parquet(
            files.join(folder, table)
        )

    write_table(MODELS_TABLE, [], MODELS_SCHEMA)
    write_table(NODES_TABLE, node_rows, NODES_SCHEMA)
    write_table(MODELS_TABLE, [model_row], MODELS_SCHEMA)


def copy_models(spark: SparkSession, folders: Sequence[str], target: str) -> None:
    """Copy the rows of several model folders, unchanged, into a new folder."""
    for table, schema in ((NODES_TABLE, NODES_SCHEMA), (MODELS_TABLE, MODELS_SCHEMA)):
        df = spark.read.schema(schema).parquet(
            *(files.join(folder, table) for folder in folders)
        )
        df.write.parquet(files.join(target, table))


def load_models(spark: SparkSession, folder: str) -> list[TreeModel]:
    """Load every model in a folder, oldest first."""
    return _load_tree_models(
        spark, folder, _read(spark, folder, MODELS_TABLE, MODELS_SCHEMA)
    )


def load_newest_model(spark: SparkSession, folder: str) -> TreeModel:
    """Load the model with the highest ``model_id``."""
    latest_df = (
        _read(spark, folder, MODELS_TABLE, MODELS_SCHEMA)
        .orderBy(F.desc("model_id"))
        .limit(1)
    )
    models = _load_tree_models(spark, folder, latest_df)
    if not models:
        raise ValueError(f"{folder} holds no finished model")
    return models[0]


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(files.join(folder, table))


def _collect_with_limit(df: DataFrame) -> list[Row]:
    rows = df.coalesce(1).take(MAX_LOADED_ROWS + 1)
    if len(rows) > MAX_LOADED_ROWS:
        raise ValueError(
            f"the models exceed {MAX_LOADED_ROWS:,} rows; divide them between several folders"
        )
    return rows


def _load_tree_models(
    spark: SparkSession, folder: str, models_df: DataFrame
) -> list[TreeModel]:
    metadata_by_id = {row.model_id: row for row in _collect_with_limit(models_df)}
    nodes_df = _read(spark, folder, NODES_TABLE, NODES_SCHEMA).filter(
        F.col("model_id").isin(list(metadata_by_id))
    )
    trees = defaultdict(lambda: defaultdict(dict))
    for model_id, tree_no, node_no, *node in _collect_with_limit(nodes_df):
        trees[model_id][tree_no][node_no] = Node(*node)
    return [
        TreeModel(
            feature_names=row.feature_names,
            trees=dict(trees[model_id]),
            best_iteration=row.best_iteration,
            threshold=parse_threshold(row.threshold_json),
            model_id=model_id,
            name=row.model_name,
        )
        for model_id, row in sorted(metadata_by_id.items())
    ]

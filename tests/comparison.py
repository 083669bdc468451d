"""Test helpers for comparing results with each other and with their reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.plans import definitions


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named result's reference SQL in DuckDB against the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(definitions.build_sql_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=tolerance,
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pandas_df = table.to_pandas()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_index = (
        pandas_df.round(6)
        .sort_values([field.name for field in fields_floats_last])
        .index
    )
    return pandas_df.loc[sorted_index].reset_index(drop=True)


def roc_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2

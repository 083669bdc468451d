"""Readers for the scoring jobs' inputs: transfers, the alert list and the roster of accounts to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.sources.tabular import (
    original_header_name,
    quoted_col,
    read_table,
    require_columns,
)

TRANSFER_COLUMNS = {
    "from_acct": "string",
    "to_acct": "string",
    "from_acct_type": "string",
    "to_acct_type": "string",
    "txn_amt": "string",
    "txn_date": "int",
    "txn_time": "string",
    "currency_type": "string",
    "channel_type": "string",
    "memo": "string",
    "load_day": "int",
}
OPTIONAL_TRANSFER_COLUMNS = ("from_acct_type", "currency_type", "memo", "load_day")
TRANSFER_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSFER_COLUMNS.items()
)

# Deduplication key: rows that match on these columns are the same transfer, regardless of when they were loaded.
TRANSFER_DEDUP_COLUMNS = [name for name in TRANSFER_COLUMNS if name != "load_day"]

# Accepted names for the account key column. Alert lists must match exactly, in this order of preference.
# Roster matching ignores case and surrounding whitespace, and uses the leftmost matching column.
ALERT_KEY_NAMES = ("acct", "alert_key")
ROSTER_KEY_NAMES = ("acct", "acct_id")


def conform_transfers(frame: DataFrame) -> DataFrame:
    """Conform raw transfers to the standard schema. A missing or invalid ``txn_date`` fails the job at runtime."""
    required_columns = [
        name for name in TRANSFER_COLUMNS if name not in OPTIONAL_TRANSFER_COLUMNS
    ]
    require_columns(frame, required_columns, "the transfer input")
    transfers_df = select_and_cast(frame, TRANSFER_COLUMNS)
    date_assertion = F.assert_true(
        F.col("txn_date").isNotNull(), "a transfer has a missing or unreadable txn_date"
    )
    return transfers_df.filter(date_assertion.isNull())


def conform_alerts(frame: DataFrame) -> DataFrame:
    """Conform an alert list to the columns ``acct``, ``event_date`` and ``load_day``."""
    key_column = next(
        (
            name
            for candidate in ALERT_KEY_NAMES
            for name in frame.columns
            if original_header_name(name) == candidate
        ),
        None,
    )
    if key_column is None:
        raise ValueError(
            f"the alert list has no column named {' or '.join(ALERT_KEY_NAMES)}"
        )
    typed_df = select_and_cast(
        frame, {key_column: "string", "event_date": "int", "load_day": "int"}
    )
    return typed_df.withColumnRenamed(key_column, "acct")


def conform_roster(frame: DataFrame) -> DataFrame:
    """Rename a roster's account key column to ``acct``, keeping all other columns."""
    key_column = next(
        (name for name in frame.columns if name.strip().lower() in ROSTER_KEY_NAMES),
        None,
    )
    if key_column is None:
        raise ValueError(
            f"the roster has no column named {' or '.join(ROSTER_KEY_NAMES)}"
        )
    rename_map = {
        name: f"roster_{name}" for name in frame.columns if name.lower() == "acct"
    } | {key_column: "acct"}
    return frame.toDF(*(rename_map.get(name, name) for name in frame.columns))


def select_and_cast(frame: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Select columns by name and cast them. Missing columns and unparseable values become null."""
    source_types = dict(frame.dtypes)
    columns = []
    for name, dtype in column_types.items():
        column = quoted_col(name) if name in source_types else F.lit(None)
        if dtype in ("int", "bigint") and source_types.get(name) == "string":
            # Exports often write integers as "3.0", which a direct cast rejects.
            column = F.coalesce(
                column.try_cast(dtype), column.try_cast("double").try_cast(dtype)
            )
        columns.append(column.try_cast(dtype).alias(name))
    return frame.select(*columns)


def read_transfers(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read raw transfers from Parquet or CSV with a header row, ignoring extra columns."""
    return read_table(spark, path, conform_transfers, multiline, spread=True)


def read_alerts(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read an alert list from Parquet or CSV with a header row."""
    return read_table(spark, path, conform_alerts, multiline)


def read_roster(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a roster from Parquet or CSV with a header row."""
    return read_table(spark, path, conform_roster, multiline)

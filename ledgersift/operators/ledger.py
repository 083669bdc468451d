"""Clean raw rows into typed transfers and split them into per-account legs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import (
    UNKNOWN_ALIASES,
    clean_amount,
    clean_code,
    clean_key,
    unknown_flag,
)
from ledgersift.functions.times import (
    BASE_DATE,
    event_timestamp,
    hour_of_day,
    night_flag,
)

CODE_COLUMNS = ("from_acct_type", "to_acct_type", "currency_type", "channel_type")
TYPED_COLUMNS = (
    "from_acct",
    "to_acct",
    *CODE_COLUMNS,
    "amount",
    "txn_date",
    "txn_ts",
    "txn_hour",
    "is_night",
    "is_self",
    "load_day",
)


def clean_transfers(
    raw: DataFrame,
    keep: Sequence[str] = (),
    base_date: date = BASE_DATE,
    unknown_spellings: Sequence[str] = UNKNOWN_ALIASES,
) -> DataFrame:
    """Clean the keys, codes, amount and time of every raw row. ``keep`` lists raw columns to pass through."""
    cleaning_exprs = _cleaning_expressions(base_date, tuple(unknown_spellings))
    flag_exprs = _transfer_flags()
    return (
        raw.withColumns(cleaning_exprs)
        .withColumns(flag_exprs)
        .selectExpr(*TYPED_COLUMNS, *keep)
    )


def account_legs(transfers: DataFrame) -> DataFrame:
    """Split each typed transfer into a payer leg (``out``) and a payee leg (``in``) in a single scan.

    Legs with a null account are dropped. A self-transfer produces both legs for the same account.
    """
    return transfers.select(*_leg_columns()).filter("acct_id IS NOT NULL")


# Building an expression takes many JVM calls, so cache the expressions that every job needs.
@cache
def _cleaning_expressions(
    base_date: date, unknown_spellings: tuple[str, ...]
) -> dict[str, Column]:
    return {
        **{name: clean_key(F.col(name)) for name in ("from_acct", "to_acct")},
        **{name: clean_code(F.col(name), unknown_spellings) for name in CODE_COLUMNS},
        "amount": clean_amount(F.col("txn_amt")),
        "txn_ts": event_timestamp(F.col("txn_date"), F.col("txn_time"), base_date),
        "txn_hour": hour_of_day(F.col("txn_time")),
    }


@cache
def _transfer_flags() -> dict[str, Column]:
    return {
        "is_night": night_flag(F.col("txn_hour")),
        "is_self": F.when(F.col("from_acct") == F.col("to_acct"), 1).otherwise(0),
    }


@cache
def _leg_columns() -> list[Column]:
    return [
        F.expr(
            "stack(2, from_acct, 'out', to_acct, to_acct, 'in', from_acct) AS (acct_id, direction, counterparty)"
        ),
        *map(
            F.col,
            (
                "amount",
                "currency_type",
                "channel_type",
                "txn_date",
                "txn_ts",
                "txn_hour",
            ),
        ),
        *map(F.col, ("is_night", "is_self")),
        unknown_flag(F.col("channel_type")).alias("is_channel_unk"),
        unknown_flag(F.col("to_acct_type")).alias("is_toacct_unk"),
        F.col("load_day"),
    ]


def legs_from_raw(raw: DataFrame) -> DataFrame:
    """Clean raw transfer rows with the default settings and split them into legs."""
    return account_legs(clean_transfers(raw))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on cleaned values without predicate pushdown, which would evaluate the cleaning expressions twice."""
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def filter_valid_payments(transfers: DataFrame) -> DataFrame:
    """Keep transfers between two different accounts that have a positive amount and a non-null timestamp."""
    return filter_without_pushdown(
        transfers, "from_acct != to_acct AND txn_ts IS NOT NULL AND amount > 0"
    )


def list_delivery_days(df: DataFrame) -> list[int]:
    """Return the distinct ``load_day`` values in ascending order. There is at most one delivery per day."""
    days = [row.load_day for row in df.select("load_day").distinct().collect()]
    if None in days:
        raise ValueError("every row needs a load_day to be placed in a delivery")
    return sorted(days)

"""Exact quantiles. The q-quantile of n values is linearly interpolated at the 0-based position q * (n - 1)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.ordered import TotalSpec, running_totals


def _interpolate(
    quantile: float, size: Column, nth_value: Callable[[Column], Column]
) -> Column:
    position = quantile * (size - 1)
    lower = nth_value(F.floor(position) + 1)
    upper = nth_value(F.ceil(position) + 1)
    return lower + (upper - lower) * (position - F.floor(position))


def array_quantile(array_col: str, quantile: float) -> Column:
    """Return a quantile of a non-empty array column sorted in ascending order."""
    return _interpolate(
        quantile,
        F.size(array_col),
        lambda position: F.element_at(array_col, position.cast("int")),
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, as ``weight``."""
    non_null = df.select(*keys, value.alias("value")).filter(F.col("value").isNotNull())
    return non_null.groupBy(*keys, "value").agg(F.count("*").alias("weight"))


def with_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count in ascending value order as ``last_position``, and the group total as ``group_rows``.

    Each value occupies the ``weight`` 1-based positions that end at ``last_position``.
    """
    return running_totals(
        counts,
        keys,
        ["value"],
        last_position=TotalSpec("weight"),
        group_rows=TotalSpec("weight", "group"),
    )


def value_at(position: Column) -> Column:
    """Return an aggregate over the output of ``with_positions`` that selects the value at a 1-based position."""
    last_position = F.col("last_position")
    return F.max(
        F.when(
            (position > last_position - F.col("weight")) & (position <= last_position),
            F.col("value"),
        )
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute ``group_rows`` and one quantile per keyword argument for each group of value counts, of any size."""
    columns = [
        _interpolate(q, F.col("group_rows"), value_at).alias(name)
        for name, q in quantiles.items()
    ]
    return with_positions(counts, keys).groupBy(*keys, "group_rows").agg(*columns)

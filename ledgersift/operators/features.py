"""The 17 behavioural features of an account.

Features are derived from mergeable aggregates, so full builds, daily incremental merges, snapshots and
streaming jobs all share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import UNKNOWN_CODE
from ledgersift.functions.numeric import safe_divide
from ledgersift.functions.times import active_days, epoch_seconds
from ledgersift.sources.tabular import quoted_col

FEATURE_TYPES = {
    "txn_count": "bigint",
    "total_amt": "double",
    "avg_amt": "double",
    "max_amt": "double",
    "min_amt": "double",
    "std_amt": "double",
    "first_txn": "timestamp_ntz",
    "last_txn": "timestamp_ntz",
    "active_days": "bigint",
    "txn_per_day": "double",
    "night_txn_ratio": "double",
    "self_txn_ratio": "double",
    "max_to_avg": "double",
    "amount_cv": "double",
    "channel_nunique": "bigint",
    "is_channel_unk": "double",
    "is_toacct_unk": "double",
}
ALL_FEATURES = list(FEATURE_TYPES)
NUMERIC_FEATURES = [
    name for name, dtype in FEATURE_TYPES.items() if dtype != "timestamp_ntz"
]

# Added to a mean amount before dividing by it.
MEAN_EPSILON = 1e-5

# Maps each ratio feature to the 0/1 leg column that it averages.
_RATIO_FLAGS = {
    "night_txn_ratio": "is_night",
    "self_txn_ratio": "is_self",
    "is_channel_unk": "is_channel_unk",
    "is_toacct_unk": "is_toacct_unk",
}

# The aggregate function used to merge each column of the partial totals.
_MERGE_AGGREGATES = {
    **dict.fromkeys(["txn_count", "total_amt", "squared_deviations"], "sum"),
    **dict.fromkeys([f"{flag}_legs" for flag in _RATIO_FLAGS.values()], "sum"),
    **dict.fromkeys(["min_amt", "first_txn", "first_load_day"], "min"),
    **dict.fromkeys(["max_amt", "last_txn", "last_load_day"], "max"),
    "channel_bits": "bit_or",
}

# Standard channels are tracked in a bitmask, so an account's legs aggregate to one row before the
# shuffle rather than one per channel. Other codes are counted by value, so the count stays exact.
STANDARD_CHANNELS = (UNKNOWN_CODE, "01", "02", "03", "04", "05", "06", "07", "08")


def unusual_channel() -> Column:
    """Return a leg's channel if it is not in ``STANDARD_CHANNELS``, otherwise null."""
    channel = F.col("channel_type")
    return F.when(~channel.isin(*STANDARD_CHANNELS), channel)


@cache
def leg_totals() -> tuple[Column, ...]:
    """Return the leg aggregates that, with the non-standard channel count, determine the features."""
    bits = (
        F.when(F.col("channel_type") == code, 1 << index)
        for index, code in enumerate(STANDARD_CHANNELS)
    )
    return (
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("total_amt"),
        F.max("amount").alias("max_amt"),
        F.min("amount").alias("min_amt"),
        (F.var_pop("amount") * F.count("*")).alias("squared_deviations"),
        F.min("txn_ts").alias("first_txn"),
        F.max("txn_ts").alias("last_txn"),
        *(F.sum(flag).alias(f"{flag}_legs") for flag in _RATIO_FLAGS.values()),
        F.bit_or(F.coalesce(*bits, F.lit(0))).alias("channel_bits"),
    )


@cache
def _build_feature_expressions() -> tuple[dict[str, Column], dict[str, Column]]:
    count = F.col("txn_count")
    smoothed_mean = F.col("avg_amt") + MEAN_EPSILON
    variance = safe_divide(F.col("squared_deviations"), count - 1)
    base_exprs = {
        "avg_amt": F.col("total_amt") / count,
        # Identical amounts must give exactly 0, not the floating-point error from merging their means.
        "std_amt": F.when(
            F.col("min_amt") < F.col("max_amt"), F.sqrt(variance)
        ).otherwise(0.0),
        "active_days": F.coalesce(
            active_days(F.col("first_txn"), F.col("last_txn")), F.lit(0)
        ),
        "channel_nunique": F.bit_count("channel_bits")
        + F.col("unusual_channels").cast("long"),
        **{
            feature: F.col(f"{flag}_legs") / count
            for feature, flag in _RATIO_FLAGS.items()
        },
    }
    derived_exprs = {
        "txn_per_day": safe_divide(count, F.col("active_days")),
        "max_to_avg": safe_divide(F.col("max_amt"), smoothed_mean),
        "amount_cv": safe_divide(F.col("std_amt"), smoothed_mean),
    }
    return base_exprs, derived_exprs


def features_from_totals(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the features from ``leg_totals`` and the ``unusual_channels`` count. Undefined numbers become 0."""
    base_exprs, derived_exprs = _build_feature_expressions()
    return (
        totals.withColumns(base_exprs)
        .withColumns(derived_exprs)
        .selectExpr("acct_id", *ALL_FEATURES, *keep)
    )


def account_features(
    legs: DataFrame, by: Sequence[str] = (), legacy_self_ratio: bool = False
) -> DataFrame:
    """Compute one feature row per account, optionally also grouped by the ``by`` columns.

    ``legacy_self_ratio`` sets ``self_txn_ratio`` to 0, for models trained on tables where it was always 0.
    """
    unusual_count = F.count_distinct(unusual_channel()).alias("unusual_channels")
    features = features_from_totals(
        legs.groupBy("acct_id", *by).agg(*leg_totals(), unusual_count), keep=by
    )
    return (
        features.withColumn("self_txn_ratio", F.lit(0.0))
        if legacy_self_ratio
        else features
    )


def partial_totals(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate legs into partial totals that can be merged incrementally.

    An account's standard channels share one row with an empty ``unusual_channel``; other channels get a row each.
    """
    channel = F.coalesce(unusual_channel(), F.lit("")).alias("unusual_channel")
    return legs.groupBy("acct_id", channel, *by).agg(
        *leg_totals(),
        F.min("load_day").alias("first_load_day"),
        F.max("load_day").alias("last_load_day"),
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the rows of ``partial_totals`` by ``keys``.

    Squared deviations are recentred on the group mean before summing. Subtracting sums of squares would
    cause catastrophic cancellation for an account that always pays the same large amount.
    """
    window = Window.partitionBy(*keys)
    count = F.col("txn_count")
    amount = F.col("total_amt")
    delta = amount / count - F.sum(amount).over(window) / F.sum(count).over(window)
    centred = totals.withColumn(
        "squared_deviations", F.col("squared_deviations") + count * F.pow(delta, 2)
    )
    merge_aggs = [
        F.expr(f"{agg_fn}({name}) AS {name}")
        for name, agg_fn in _MERGE_AGGREGATES.items()
    ]
    return centred.groupBy(*keys).agg(*merge_aggs, *extra_aggs)


def accumulate_totals(totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row of ``partial_totals`` with the cumulative totals over a running ``window``.

    Squared deviations are summed around the mean of the window's first row for numerical stability.
    """
    count = F.col("txn_count")
    squared_deviations = F.col("squared_deviations")
    correction = count * F.pow(F.col("total_amt") / count - F.col("centre"), 2)
    return (
        totals.withColumn("centre", F.first(F.col("total_amt") / count).over(window))
        .withColumn("squared_deviations", squared_deviations + correction)
        .withColumns(
            {
                name: F.expr(f"{agg_fn}({name})").over(window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )
        .withColumn(
            "squared_deviations",
            F.greatest(squared_deviations - correction, F.lit(0.0)),
        )
        .drop("centre")
    )


def features_from_partial_totals(totals: DataFrame) -> DataFrame:
    """Compute each account's features from partial totals, with the first and last load day of its legs."""
    unusual_count = F.count_distinct(F.nullif("unusual_channel", F.lit(""))).alias(
        "unusual_channels"
    )
    return features_from_totals(
        merge_totals(totals, ["acct_id"], unusual_count),
        keep=["first_load_day", "last_load_day"],
    )


def to_numeric_columns(
    features: DataFrame, names: Sequence[str | None]
) -> list[Column]:
    """Cast the named model inputs to double. Timestamps become epoch seconds; missing or string columns become 0."""
    dtypes = dict(features.dtypes)
    return [_to_numeric_column(name, dtypes.get(name)) for name in names]


@cache
def _to_numeric_column(name: str | None, kind: str | None) -> Column:
    column = F.lit(0) if kind in (None, "string") else quoted_col(name)
    return (epoch_seconds(column) if kind == "timestamp_ntz" else column).cast("double")


def feature_means(
    features: DataFrame, names: Sequence[str | None]
) -> dict[str | None, float | None]:
    """Return the mean of each named feature over all accounts, ignoring nulls."""
    return (
        dict(
            zip(
                names,
                features.agg(*map(F.avg, to_numeric_columns(features, names))).first(),
            )
        )
        if names
        else {}
    )


def unpivot_features(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the numeric features into one ``feature``, ``value`` row per account and feature."""
    return features.unpivot(list(keep), NUMERIC_FEATURES, "feature", "value")

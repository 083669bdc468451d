"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.features import unpivot_features

# 2**13 registers take 4 KiB and give a standard error of about 1%. Small sets take far less.
_HLL_LG_CONFIG_K = 13
_PERCENTILE_ACCURACY = 5_000
_MERGE_TASKS = 256


def estimate_distinct_counterparties(legs: DataFrame) -> DataFrame:
    """Return each account's exact leg count and a HyperLogLog estimate of its distinct counterparties."""
    sketch = F.hll_sketch_agg("counterparty", _HLL_LG_CONFIG_K)
    return legs.groupBy("acct_id").agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_estimate(sketch).alias("counterparty_estimate"),
    )


def daily_account_sketches(legs: DataFrame) -> DataFrame:
    """Return the leg count and a HyperLogLog sketch of the accounts for each channel and day."""
    return legs.groupBy("channel_type", "txn_date").agg(
        F.count("*").alias("legs"),
        F.hll_sketch_agg("acct_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_accounts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate each channel's active accounts per day and over a trailing window, using only the daily sketches."""
    window = Window.partitionBy("channel_type").orderBy(F.col("txn_date").cast("long"))
    rolling_sketch = F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
    return sketches.select(
        "channel_type",
        "txn_date",
        "legs",
        F.hll_sketch_estimate("sketch").alias("accounts_1d"),
        F.hll_sketch_estimate(rolling_sketch).alias(f"accounts_{days}d"),
    )


def estimate_feature_percentiles(features: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of every numeric feature, with a rank error of at most 0.02% of the accounts."""
    quantiles = [pct / 100 for pct in range(1, 100)]
    estimates = F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY)
    return (
        unpivot_features(features)
        .groupBy("feature")
        .agg(F.count("*").alias("accounts"), estimates.alias("estimates"))
        .select(
            "feature", "accounts", F.posexplode("estimates").alias("index", "estimate")
        )
        .select("feature", (F.col("index") + 1).alias("pct"), "accounts", "estimate")
    )


def find_heavy_hitter_accounts(legs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every account with more than ``min_share`` of all legs, in one pass with frequent-item sketches.

    Estimates never undercount, and overcount by less than a third of that share. The per-partition
    sketches are merged in two stages, so that no single task receives all of them.
    """
    max_items_tracked = F.lit(math.ceil(10 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketches = legs.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("acct_id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("legs"),
    )
    # Spark cannot merge zero sketches, so group by a constant, which returns no rows for empty input.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("legs").alias("total_legs"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    candidates = merged.select(
        estimates.alias("acct_id", "legs_estimate"), "total_legs"
    )
    return candidates.filter(F.col("legs_estimate") >= F.col("total_legs") * min_share)

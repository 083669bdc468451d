"""Feature statistics: per-class distributions, pairwise correlations and drift over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import clip, index_pairs, sum_if
from ledgersift.operators.features import (
    NUMERIC_FEATURES,
    account_features,
    to_numeric_columns,
    unpivot_features,
)
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.operators.quantiles import (
    exact_quantiles,
    value_at,
    value_counts,
    with_positions,
)
from ledgersift.sources.scratch import materialize

DRIFT_BINS = 10

_BIN_DECIMALS = 6
_BIN_SMOOTHING = 0.5


def feature_stats_by_class(labelled: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact median per feature and class."""
    keys = ["feature", LABEL_COLUMN]
    unpivoted = unpivot_features(
        materialize(labelled.select(*NUMERIC_FEATURES, LABEL_COLUMN)),
        keep=[LABEL_COLUMN],
    )
    medians = exact_quantiles(
        value_counts(unpivoted, keys, F.col("value")), keys, median_value=0.5
    )
    summary_stats = unpivoted.groupBy(*keys).agg(
        F.count("*").alias("accounts"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return summary_stats.join(medians, keys).select(
        *keys,
        "accounts",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    )


def compute_correlations(labelled: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label; null if either column is constant."""
    col_names = sorted([*NUMERIC_FEATURES, LABEL_COLUMN])
    vectors = labelled.select(
        F.array(*to_numeric_columns(labelled, col_names)).alias("vector")
    )
    x, y = F.col("x"), F.col("y")
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary & (F.abs(coefficient) < float("inf")), clip(coefficient, -1.0, 1.0)
    )

    # Append a null vector so every pair appears in the result even when the input is empty.
    null_row = labelled.sparkSession.range(1).select(
        F.lit(None).cast("array<double>").alias("vector")
    )
    return (
        vectors.union(null_row)
        .select("vector", F.inline(index_pairs(len(col_names))))
        .selectExpr("a", "b", "vector[a] AS x", "vector[b] AS y")
        .groupBy("a", "b")
        .agg(correlation.alias("correlation"), F.count(x).alias("accounts"))
        .select(
            *(F.get(F.lit(col_names), side).alias(f"feature_{side}") for side in "ab"),
            "correlation",
            "accounts",
        )
    )


def compute_feature_drift(legs: DataFrame, split_day: int) -> DataFrame:
    """Compute each feature's mean and population stability index (PSI) across an early and a late period.

    The early period runs up to and including ``split_day``, and its exact deciles are the bin edges.
    """
    is_early = F.col("is_early")
    value = F.col("value")
    period_features = account_features(
        legs.withColumn("is_early", F.col("txn_date") <= split_day), by=["is_early"]
    )
    unpivoted = unpivot_features(
        materialize(period_features.select(*NUMERIC_FEATURES, "is_early")),
        keep=["is_early"],
    )
    # Rounding is expensive, so apply it after aggregating to distinct values.
    counts = materialize(
        value_counts(unpivoted, ["feature", "is_early"], value).withColumn(
            "rounded", F.round(value, _BIN_DECIMALS)
        )
    )

    early_grouped = counts.filter(is_early).groupBy(
        "feature", F.col("rounded").alias("value")
    )
    positions = with_positions(
        early_grouped.agg(F.sum("weight").alias("weight")), ["feature"]
    )
    edges = {
        f"edge_{k}": value_at(F.ceil(k * F.col("group_rows") / DRIFT_BINS))
        for k in range(1, DRIFT_BINS)
    }
    edges_per_feature = positions.groupBy("feature").agg(
        *(edge.alias(name) for name, edge in edges.items())
    )
    bin_index = sum((F.col(name) < F.col("rounded")).cast("int") for name in edges)

    def build_period_aggs(prefix: str, in_period: Column) -> list[Column]:
        num_accounts = sum_if(in_period, "weight")
        bin_counts = [
            sum_if(in_period & (F.col("bin") == k), "weight") for k in range(DRIFT_BINS)
        ]
        shares = [
            (count + _BIN_SMOOTHING) / (num_accounts + _BIN_SMOOTHING * DRIFT_BINS)
            for count in bin_counts
        ]
        mean = F.try_divide(sum_if(in_period, value * F.col("weight")), num_accounts)
        return [
            num_accounts.alias(f"{prefix}_accounts"),
            mean.alias(f"{prefix}_mean"),
            F.array(*shares).alias(f"{prefix}_shares"),
        ]

    psi_terms = F.zip_with(
        "early_shares",
        "late_shares",
        lambda early, late: (late - early) * F.log(late / early),
    )
    return (
        counts.join(F.broadcast(edges_per_feature), "feature")
        .withColumn("bin", bin_index)
        .groupBy("feature")
        .agg(
            *build_period_aggs("early", is_early), *build_period_aggs("late", ~is_early)
        )
        .filter(F.col("late_accounts") > 0)
        .withColumn("psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x))
        .select(
            "feature",
            "early_accounts",
            "late_accounts",
            "early_mean",
            "late_mean",
            "psi",
        )
    )

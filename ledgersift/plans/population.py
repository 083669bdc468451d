"""Population-level queries: feature statistics, approximate aggregates, segments and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.ml import lookalikes, unsupervised
from ledgersift.ml.vectors import standardised
from ledgersift.operators import feature_stats, sketches
from ledgersift.operators.labels import LABEL_COLUMN, with_labels
from ledgersift.plans.dataset import Dataset, resolve_output_path


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between alerted and normal accounts."""
    return feature_stats.feature_stats_by_class(
        Dataset(spark, data_dir).labelled_features
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the features with each other and with the label to identify redundant and predictive ones."""
    return feature_stats.compute_correlations(
        Dataset(spark, data_dir).labelled_features
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the first and second halves of the transfer history."""
    data = Dataset(spark, data_dir)
    first_day, last_day = data.transfers.agg(
        F.min("txn_date"), F.max("txn_date")
    ).first()
    return feature_stats.compute_feature_drift(
        data.legs, ((first_day or 0) + (last_day or 0)) // 2
    )


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every feature, for comparing an account with the population."""
    return sketches.estimate_feature_percentiles(Dataset(spark, data_dir).features)


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counterparty counts in one shuffle, using at most a few kilobytes per account."""
    return sketches.estimate_distinct_counterparties(Dataset(spark, data_dir).legs)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one sketch per channel and day, and use the sketches to estimate daily and 30-day active accounts."""
    path = resolve_output_path(spark, output, "daily_account_sketches")
    sketches_df = sketches.daily_account_sketches(Dataset(spark, data_dir).legs)
    sketches_df.write.mode("overwrite").parquet(path)
    return sketches.estimate_active_accounts(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with over 0.1% of all legs, without computing a count for every account."""
    return sketches.find_heavy_hitter_accounts(Dataset(spark, data_dir).legs)


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts into eight behavioural segments and report the alert rate of each."""
    scaled_df = standardised(
        Dataset(spark, data_dir).labelled_features, keep=[LABEL_COLUMN]
    )
    return unsupervised.describe_segments(unsupervised.with_segments(scaled_df))


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by unsupervised anomaly score to detect suspicious activity that has not been reported."""
    data = Dataset(spark, data_dir)
    scores_df = unsupervised.with_anomaly_scores(standardised(data.features))
    return with_labels(scores_df, data.table("alerts")).select(
        "acct_id", LABEL_COLUMN, "anomaly_score", "anomaly_rank"
    )


def alert_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest normal accounts in feature space for each alerted account."""
    scaled_df = standardised(
        Dataset(spark, data_dir).labelled_features, keep=[LABEL_COLUMN]
    )
    return lookalikes.find_nearest_normal_accounts(scaled_df)

"""Queries that incrementally update stored tables with the latest delivery.

Each query first loads the earlier deliveries into the store in ``output``, which is a no-op if they
are already loaded, and then applies the latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.jobs.alert_registry import AlertRegistry
from ledgersift.jobs.daily_totals import DailyTotalsStore
from ledgersift.jobs.feature_store import FeatureStore, ScoreStore
from ledgersift.jobs.snapshots import FeatureSnapshots
from ledgersift.plans.dataset import Dataset, resolve_output_path


def _split_latest_delivery(
    data: Dataset, table_name: str
) -> tuple[DataFrame, DataFrame, int | None]:
    """Return a table's earlier deliveries, its latest delivery and the latest ``load_day``."""
    df = data.table(table_name)
    latest_day = data.latest_delivery(table_name)
    return (
        df.filter(F.col("load_day") < latest_day),
        df.filter(F.col("load_day") == latest_day),
        latest_day,
    )


def merge_account_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest transfers into the feature store without recomputing the full history."""
    history_df, latest_df, _ = _split_latest_delivery(
        Dataset(spark, data_dir), "transfers"
    )
    feature_store = FeatureStore(
        spark, resolve_output_path(spark, output, "feature_store")
    )
    feature_store.merge(history_df)
    feature_store.merge(latest_df)
    return feature_store.features()


def rescore_changed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore only the accounts affected by the latest transfers and report label changes."""
    data = Dataset(spark, data_dir)
    history_df, latest_df, latest_day = _split_latest_delivery(data, "transfers")
    feature_store = FeatureStore(
        spark, resolve_output_path(spark, output, "feature_store")
    )
    score_store = ScoreStore(feature_store, data.newest_model)
    for transfers_df in (history_df, latest_df):
        feature_store.merge(transfers_df)
        score_store.refresh()
    return score_store.changes(latest_day)


def upsert_alert_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest alerts, including late-arriving and duplicate ones, into the alert registry."""
    history_df, latest_df, _ = _split_latest_delivery(
        Dataset(spark, data_dir), "alerts"
    )
    registry = AlertRegistry(
        spark, resolve_output_path(spark, output, "alert_registry")
    )
    registry.upsert(history_df)
    registry.upsert(latest_df)
    return registry.read()


def restate_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the stored daily totals with the latest transfers, rewriting only the affected days."""
    data = Dataset(spark, data_dir)
    history_df, _, latest_day = _split_latest_delivery(data, "transfers")
    totals_store = DailyTotalsStore(
        spark, resolve_output_path(spark, output, "daily_totals")
    )
    totals_store.update(history_df)
    totals_store.update(data.table("transfers"))
    return (
        totals_store.read()
        .withColumn("is_restated", F.col("written_for") == latest_day)
        .drop("written_for")
    )


def backfill_feature_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill point-in-time feature snapshots at 30-day intervals, writing only the missing ones."""
    snapshots = FeatureSnapshots(
        spark, resolve_output_path(spark, output, "feature_snapshots")
    )
    snapshots.backfill(Dataset(spark, data_dir).table("transfers"))
    return snapshots.read()

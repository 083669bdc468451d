"""Queries that run the streaming jobs by replaying the stored transfers in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.dataset import Dataset, resolve_output_path
from ledgersift.streaming.aggregates import (
    AccountFeatureStream,
    HourlyChannelStream,
    RosterScoreStream,
)
from ledgersift.streaming.landing import (
    AlertedLegStream,
    DistinctTransferStream,
    ReturnedTransferStream,
)
from ledgersift.streaming.sessions import SessionStream


def stream_ingest_distinct_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming transfers exactly once, deduplicating rows that the source resends."""
    job = DistinctTransferStream(
        spark, resolve_output_path(spark, output, "distinct_transfers")
    )
    return job.replay(Dataset(spark, data_dir).path("transfers"))


def stream_account_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the account features as transfers arrive."""
    job = AccountFeatureStream(
        spark, resolve_output_path(spark, output, "live_features")
    )
    return job.replay(Dataset(spark, data_dir).path("transfers"))


def stream_roster_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore a roster account with the latest model whenever one of its transfers arrives."""
    data = Dataset(spark, data_dir)
    path = resolve_output_path(spark, output, "live_scores")
    return RosterScoreStream(
        spark, path, data.table("roster"), data.newest_model
    ).replay(data.path("transfers"))


def stream_hourly_channel_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming transfers by channel and event-time hour."""
    job = HourlyChannelStream(
        spark, resolve_output_path(spark, output, "hourly_channel_totals")
    )
    return job.replay(Dataset(spark, data_dir).path("transfers"))


def stream_alerted_account_legs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit a notification for every new transfer that involves a previously alerted account."""
    data = Dataset(spark, data_dir)
    job = AlertedLegStream(
        spark, resolve_output_path(spark, output, "notices"), data.table("alerts")
    )
    return job.replay(data.path("transfers"))


def stream_account_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each account's transfers into sessions separated by more than 30 minutes of inactivity."""
    job = SessionStream(spark, resolve_output_path(spark, output, "sessions"))
    return job.replay(Dataset(spark, data_dir).path("transfers"))


def stream_returned_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect transfers returned for the same amount within a day, as soon as both transfers have arrived."""
    job = ReturnedTransferStream(
        spark, resolve_output_path(spark, output, "returned_transfers")
    )
    return job.replay(Dataset(spark, data_dir).path("transfers"))

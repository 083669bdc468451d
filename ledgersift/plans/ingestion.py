"""Ingestion and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import stages
from ledgersift.operators import quality
from ledgersift.plans.dataset import Dataset, resolve_output_path
from ledgersift.sources.account_lists import parse_account_lists


def ingest_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the transfers with cleaned keys, codes, amounts, event times and flags."""
    return stages.ingest_transfers(
        spark,
        Dataset(spark, data_dir).path("transfers"),
        resolve_output_path(spark, output),
    )


def account_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer and payee legs of every transfer, the ledger from which all features are derived."""
    return Dataset(spark, data_dir).legs


def read_account_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the accounts from the branch CSV lists and report files that have no account column."""
    return parse_account_lists(Dataset(spark, data_dir).table("list_files"))


def transfer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues per delivery that cleaning would mask, to detect upstream failures."""
    return quality.count_transfer_issues(Dataset(spark, data_dir).table("transfers"))


def key_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List account keys with inconsistent spellings, which split account histories or cause missed labels."""
    data = Dataset(spark, data_dir)
    return quality.key_spelling_conflicts(
        data.table("transfers"), data.table("alerts"), data.table("roster")
    )


def validate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the roster as a submission, checking for missing keys, invalid labels and duplicate accounts."""
    return quality.count_submission_issues(Dataset(spark, data_dir).table("roster"))

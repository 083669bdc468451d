"""Batch scoring queries that use the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.jobs import stages
from ledgersift.ml import calibration, diagnostics, metrics, scoring
from ledgersift.operators import roster
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.plans.dataset import Dataset, resolve_output_path
from ledgersift.sources.account_lists import parse_account_lists
from ledgersift.sources.scratch import Staged, materialize
from ledgersift.sources.tabular import write_csv


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with each saved model and its threshold."""
    data = Dataset(spark, data_dir)
    return scoring.score_with_models(data.features, data.models)


def score_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every roster row with the latest model, and write the full results and the submission."""
    data = Dataset(spark, data_dir)
    with Staged(data.features) as staged_features:
        return stages.score_roster(
            spark,
            staged_features.path,
            data.folder,
            data.path("roster"),
            resolve_output_path(spark, output),
        )


def score_branch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the branch account lists, returning one result per record so each can be matched to its input."""
    data = Dataset(spark, data_dir)
    parsed_df = materialize(parse_account_lists(data.table("list_files")))
    records_df = parsed_df.filter("status = 'ok'").select(
        "file_id", "record_no", "kind", F.col("acct_id").alias("acct")
    )
    return _score_requests(data, records_df)


def _score_requests(data: Dataset, requests_df: DataFrame) -> DataFrame:
    scores_df = scoring.score_roster_accounts(
        requests_df, materialize(data.features), data.newest_model
    )
    return scoring.attach_scores(requests_df, scores_df)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the predicted labels of the roster to detect an all-zero or heavily skewed submission."""
    data = Dataset(spark, data_dir)
    return metrics.label_distribution(_score_requests(data, data.table("roster")))


def roster_features_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each roster account, imputing population means for unseen accounts."""
    data = Dataset(spark, data_dir)
    return roster.imputed_features(data.table("roster"), materialize(data.features))


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster accounts with transfer history, and those that only match case-insensitively."""
    data = Dataset(spark, data_dir)
    return roster.roster_coverage(data.table("roster"), materialize(data.accounts))


def cold_start_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster accounts without transfer history, along with any case-insensitive match."""
    data = Dataset(spark, data_dir)
    return roster.cold_start_accounts(data.table("roster"), materialize(data.accounts))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raised the score most for each account flagged by the latest model."""
    data = Dataset(spark, data_dir)
    flagged_df = scoring.score(data.features, data.newest_model).filter(
        F.col("label") == 1
    )
    return scoring.top_feature_contributions(flagged_df, data.newest_model)


def review_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the highest-risk 1% of non-alerted accounts as a ranked review queue for investigators."""
    data = Dataset(spark, data_dir)
    queue_df = diagnostics.review_queue(
        scoring.score(data.labelled_features, data.newest_model)
    )
    write_csv(
        queue_df,
        resolve_output_path(spark, output, "review_queue"),
        order_by=["queue_rank"],
    )
    return queue_df


def calibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and apply a calibration that maps the latest model's scores to observed alert rates."""
    data = Dataset(spark, data_dir)
    predictions_df = scoring.with_probability(data.labelled_features, data.newest_model)
    scores_df = materialize(
        predictions_df.select("acct_id", LABEL_COLUMN, "probability")
    )
    calibration_dir = resolve_output_path(spark, output, "calibration")
    calibration.save_calibration(
        calibration.fit_calibration(scores_df), calibration_dir
    )
    return calibration.calibrate(scores_df, calibration_dir)

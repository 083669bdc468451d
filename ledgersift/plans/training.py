"""Queries for labelling accounts, building training sets and training models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import stages
from ledgersift.jobs.end_to_end import run_all
from ledgersift.jobs.layout import RunFolder
from ledgersift.jobs.promotion import retrain_and_promote
from ledgersift.ml import boosting, experiments
from ledgersift.ml.boosting import STANDARD_FIT, BoostingSettings
from ledgersift.ml.experiments import FAST_FIT_SETTINGS, TUNING_SETTINGS
from ledgersift.ml.linear import fit_logistic
from ledgersift.ml.model_store import load_newest_model, save_model
from ledgersift.ml.scoring import score
from ledgersift.ml.vectors import standardised
from ledgersift.operators import labels, sampling
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.plans.dataset import Dataset, resolve_output_path
from ledgersift.sources import files
from ledgersift.sources.scratch import Staged, materialize
from ledgersift.sources.tabular import write_csv

OUT_OF_TIME_DAYS = 30


def label_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every account as alerted or normal, with the day of its first alert."""
    return Dataset(spark, data_dir).labels


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class sizes and the number of alerts that match an account, as a pre-training check."""
    data = Dataset(spark, data_dir)
    return labels.class_balance(data.accounts, data.table("alerts"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the accounts for validation, preserving the class proportions."""
    return sampling.stratified_split(
        materialize(Dataset(spark, data_dir).labels.select("acct_id", LABEL_COLUMN))
    )


def build_balanced_trainset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a shuffled training set of all alerted accounts and an equal number of normal accounts."""
    data = Dataset(spark, data_dir)
    with Staged(data.features) as staged_features:
        return stages.build_trainset(
            spark,
            staged_features.path,
            data.path("alerts"),
            resolve_output_path(spark, output),
        )


def train_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Train and save the classifier and its threshold, then score the training set with the saved model."""
    output = resolve_output_path(spark, output)
    split_df = _train(spark, data_dir, output, settings).split
    scores_df = score(split_df, load_newest_model(spark, RunFolder(output).model))
    return scores_df.select(
        "acct_id", LABEL_COLUMN, "subset", "probability", "threshold", "label"
    )


def training_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Train the classifier and return its losses per boosting round, marking the selected round."""
    training_result = _train(
        spark, data_dir, resolve_output_path(spark, output), settings
    )
    train_df, validation_df = (
        sampling.subset(training_result.split, name) for name in ("train", "valid")
    )
    return boosting.loss_curve(training_result.fit, train_df, validation_df)


def trained_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Train the classifier, then save and rank its feature importances by split count."""
    return boosting.split_importance(
        spark,
        _train(spark, data_dir, resolve_output_path(spark, output), settings).model,
    )


def files_to_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Run the full pipeline from raw inputs through training to a scored roster, resuming an interrupted run."""
    data = Dataset(spark, data_dir)
    input_paths = (
        data.path(table_name) for table_name in ("transfers", "alerts", "roster")
    )
    return run_all(spark, *input_paths, resolve_output_path(spark, output), settings)


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Retrain, and promote the new model only if it ranks held-out accounts better than the production model."""
    data = Dataset(spark, data_dir)
    output = resolve_output_path(spark, output)
    return retrain_and_promote(
        spark, data.features, data.path("alerts"), data.folder, output, settings
    )


def cross_validated_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Evaluate the classifier with five-fold cross-validation, so that every score is out-of-fold."""
    return experiments.cross_validate(
        _build_balanced_sample(Dataset(spark, data_dir)), settings=settings
    )


def tune_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = TUNING_SETTINGS,
) -> DataFrame:
    """Tune the tree size and learning rate on a single validation set, and save the best model."""
    split_df = sampling.stratified_split(
        materialize(_build_balanced_sample(Dataset(spark, data_dir)))
    )
    tuning_result = experiments.tune_hyperparameters(split_df, settings=settings)
    model_dir = resolve_output_path(spark, output, "tuned_model")
    save_model(spark, tuning_result.best_model, model_dir)
    files.write_json(
        spark,
        files.join(model_dir, "settings.json"),
        asdict(tuning_result.best_settings),
    )
    return tuning_result.scores


def train_weighted_all_accounts(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Train on all accounts with class weights instead of undersampling the normal accounts."""
    return experiments.fit_class_weighted(
        _split_all_accounts(Dataset(spark, data_dir)), settings
    )


def undersampled_ensemble(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Average five models trained on different balanced samples, and report their score spread per account."""
    return experiments.fit_ensemble(
        _split_all_accounts(Dataset(spark, data_dir)), settings=settings
    )


def train_with_network_features(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Train with neighbour and alerted-neighbour counts as features, without leaking validation labels."""
    data = Dataset(spark, data_dir)
    return experiments.fit_with_neighbour_features(
        _split_all_accounts(data), data.legs, settings
    )


def out_of_time_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Train on data as of 30 days before the latest delivery, and compare the scores with subsequent alerts."""
    data = Dataset(spark, data_dir)
    cutoff_day = (data.latest_delivery("transfers") or 0) - OUT_OF_TIME_DAYS
    return experiments.fit_out_of_time(
        data.table("transfers"), data.table("alerts"), cutoff_day, settings
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression on all accounts as a baseline for the tree models, and save its coefficients."""
    scaled_df = standardised(
        Dataset(spark, data_dir).labelled_features, keep=[LABEL_COLUMN]
    )
    model = fit_logistic(scaled_df)
    write_csv(
        model.terms(spark), resolve_output_path(spark, output, "logistic_coefficients")
    )
    return scaled_df.select(
        "acct_id", LABEL_COLUMN, model.probability().alias("probability")
    )


def _train(
    spark: SparkSession, data_dir: str, output: str, settings: BoostingSettings
) -> stages.Training:
    build_balanced_trainset(spark, data_dir, output)
    return stages.train_model(spark, RunFolder(output).trainset, output, settings)


def _build_balanced_sample(data: Dataset) -> DataFrame:
    return sampling.undersample(materialize(data.labelled_features))


def _split_all_accounts(data: Dataset) -> DataFrame:
    return sampling.stratified_split(materialize(data.labelled_features))

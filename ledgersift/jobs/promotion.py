"""Champion/challenger retraining: promote a new classifier only if it outperforms the current one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.jobs import stages
from ledgersift.jobs.layout import RunFolder
from ledgersift.ml.boosting import STANDARD_FIT, BoostingSettings
from ledgersift.ml.metrics import compute_score_metrics
from ledgersift.ml.model_store import copy_models, load_newest_model, save_model
from ledgersift.ml.scoring import score_with_models
from ledgersift.operators.labels import LABEL_COLUMN, with_labels
from ledgersift.operators.sampling import stratified_split, subset
from ledgersift.sources import files
from ledgersift.sources.inputs import read_alerts
from ledgersift.sources.scratch import Staged, materialize


def retrain_and_promote(
    spark: SparkSession,
    features: DataFrame,
    alerts_path: str,
    models_dir: str,
    output_dir: str,
    settings: BoostingSettings = STANDARD_FIT,
) -> DataFrame:
    """Train a challenger, evaluate it against the latest model in ``models_dir``, and return both models' scores.

    A stratified 20% of accounts is held out from training, early stopping and threshold selection. The challenger
    is promoted only if its holdout ROC AUC is higher, but is always saved to ``<output_dir>/challenger``.
    ``<output_dir>/models`` receives all earlier models, plus the challenger if it was promoted.

    Both directories are published by atomic rename and never overwritten. Rerunning with the same ``output_dir``
    completes or repeats the evaluation of the saved challenger; training a new one requires a new directory.
    """
    champion = load_newest_model(spark, models_dir)
    split = stratified_split(
        materialize(with_labels(features, read_alerts(spark, alerts_path)))
    )
    challenger_dir = files.join(output_dir, "challenger")
    published_dir = files.join(output_dir, "models")

    if not files.exists(spark, challenger_dir):
        with Staged(subset(split, "train").select(features.columns)) as train:
            stages.build_trainset(
                spark, train.path, alerts_path, output_dir, settings.seed
            )
        trained_model = stages.train_model(
            spark, RunFolder(output_dir).trainset, output_dir, settings
        ).model
        with files.published(spark, challenger_dir) as staging_dir:
            save_model(
                spark,
                replace(trained_model, model_id=champion.model_id + 1),
                staging_dir,
            )
    challenger = load_newest_model(spark, challenger_dir)
    if challenger.model_id != champion.model_id + 1:
        raise ValueError(
            f"{output_dir} holds the challenger of another model; name a new output folder"
        )

    aligned_models = [
        model.aligned_to(features.columns) for model in (champion, challenger)
    ]
    scores = materialize(
        score_with_models(subset(split, "valid"), aligned_models, keep=[LABEL_COLUMN])
    )
    auc_by_model = dict(
        compute_score_metrics(scores, ["model_id"])
        .select("model_id", "roc_auc")
        .collect()
    )
    champion_auc, challenger_auc = (
        auc_by_model.get(model.model_id) for model in aligned_models
    )
    should_promote = champion_auc is not None and challenger_auc > champion_auc
    if not files.exists(spark, published_dir):
        with files.published(spark, published_dir) as staging_dir:
            copy_models(
                spark,
                [models_dir, challenger_dir] if should_promote else [models_dir],
                staging_dir,
            )

    is_challenger = F.col("model_id") == challenger.model_id
    return scores.select(
        F.when(is_challenger, "challenger").otherwise("champion").alias("role"),
        "acct_id",
        "model_id",
        LABEL_COLUMN,
        "probability",
        "threshold",
        "label",
        F.when(is_challenger, challenger_auc)
        .otherwise(champion_auc)
        .cast("double")
        .alias("roc_auc"),
        (is_challenger == should_promote).alias("is_chosen"),
    )

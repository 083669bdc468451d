"""Training and evaluation strategies beyond the standard fit on a balanced sample.

These experiments compare many models, so they default to few rounds, shallow trees and a higher learning rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import product
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.numeric import log_loss, sigmoid
from ledgersift.ml.boosting import BoostingSettings, fit_trees, tune_threshold
from ledgersift.ml.metrics import compute_score_metrics
from ledgersift.ml.scoring import margin, score, score_with_models, with_probability
from ledgersift.ml.tree_model import DEFAULT_THRESHOLD, TreeModel
from ledgersift.operators.counterparties import compute_alert_exposure
from ledgersift.operators.features import NUMERIC_FEATURES, account_features
from ledgersift.operators.joins import union_all
from ledgersift.operators.labels import LABEL_COLUMN, class_counts, with_labels
from ledgersift.operators.ledger import legs_from_raw
from ledgersift.operators.sampling import stratified_folds, subset, undersample
from ledgersift.sources.scratch import materialize
from ledgersift.sources.tabular import create_local_df

FAST_FIT_SETTINGS = BoostingSettings(max_leaves=16, learning_rate=0.2, max_rounds=20)
# A small minimum leaf size lets different max_leaves values produce different trees even on a few hundred accounts.
TUNING_SETTINGS = replace(FAST_FIT_SETTINGS, min_leaf_rows=5)

_MAX_CONCURRENT_FITS = 5

Choice = TypeVar("Choice")


def _fit_in_parallel(
    spark: SparkSession, fit: Callable[[Choice], TreeModel], params: Iterable[Choice]
) -> list[TreeModel]:
    """Run independent fits concurrently, since a single fit is a series of short jobs that leaves most cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), param)
            for param in params
        ]
        return [
            replace(future.result(), model_id=model_id)
            for model_id, future in enumerate(futures, 1)
        ]


def cross_validate(
    train_df: DataFrame,
    num_folds: int = 5,
    settings: BoostingSettings = FAST_FIT_SETTINGS,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return out-of-fold scores with each fold's ROC AUC."""
    folds_df = materialize(stratified_folds(train_df, num_folds, settings.seed))
    fold = F.col("fold")
    fold_ids = sorted(row.fold for row in folds_df.select(fold).distinct().collect())
    models = _fit_in_parallel(
        folds_df.sparkSession,
        lambda fold_id: fit_trees(
            folds_df.filter(fold != fold_id), NUMERIC_FEATURES, settings
        ),
        fold_ids,
    )
    held_out = [
        with_probability(folds_df.filter(fold == fold_id), model)
        for fold_id, model in zip(fold_ids, models)
    ]
    scores = materialize(
        union_all(held_out).select("acct_id", LABEL_COLUMN, "fold", "probability")
    )
    auc_per_fold = compute_score_metrics(scores, ["fold"]).select(
        "fold", F.col("roc_auc").alias("fold_auc")
    )
    return scores.join(F.broadcast(auc_per_fold), "fold").select(
        *scores.columns, "fold_auc"
    )


@dataclass(frozen=True)
class TuningResult:
    """Validation scores of all candidates, with the best model and its settings."""

    scores: DataFrame
    best_model: TreeModel
    best_settings: BoostingSettings


def tune_hyperparameters(
    split_df: DataFrame,
    leaf_counts: Sequence[int] = (8, 63),
    rate_pcts: Sequence[int] = (5, 20),
    settings: BoostingSettings = TUNING_SETTINGS,
) -> TuningResult:
    """Grid-search tree size and learning rate for the lowest validation loss. Ties go to the simpler model."""
    spark = split_df.sparkSession
    train_df = subset(split_df, "train")
    grid = sorted(product(leaf_counts, rate_pcts))
    candidates = [
        replace(settings, max_leaves=leaves, learning_rate=pct / 100)
        for leaves, pct in grid
    ]
    models = _fit_in_parallel(
        spark,
        lambda candidate: fit_trees(train_df, NUMERIC_FEATURES, candidate),
        candidates,
    )

    scores = materialize(
        score_with_models(subset(split_df, "valid"), models, keep=[LABEL_COLUMN])
    )
    losses = dict(
        scores.groupBy("model_id")
        .agg(F.avg(log_loss(F.col("probability"), F.col(LABEL_COLUMN))))
        .collect()
    )
    best_index = min(range(len(grid)), key=lambda i: losses[models[i].model_id])
    summary = create_local_df(
        spark,
        [
            (model.model_id, *grid[i], losses[model.model_id], i == best_index)
            for i, model in enumerate(models)
        ],
        "model_id bigint, max_leaves int, rate_pct int, valid_loss double, is_best boolean",
    )
    candidate_scores = scores.join(F.broadcast(summary), "model_id").select(
        "max_leaves",
        "rate_pct",
        "acct_id",
        LABEL_COLUMN,
        "probability",
        "valid_loss",
        "is_best",
    )
    return TuningResult(candidate_scores, models[best_index], candidates[best_index])


def fit_class_weighted(
    split_df: DataFrame, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Train on all ``train`` accounts with balanced class weights, and score every account."""
    counts = class_counts(subset(split_df, "train"))
    class_size = F.when(F.col(LABEL_COLUMN) == 1, counts[1]).otherwise(counts[0])
    weight = F.when(
        F.col("subset") == "train",
        F.try_divide(F.lit(sum(counts.values()) / 2), class_size),
    )
    weighted = split_df.withColumn("weight", weight)
    model, _ = tune_threshold(
        fit_trees(subset(weighted, "train"), NUMERIC_FEATURES, settings),
        subset(weighted, "valid"),
    )
    return score(weighted, model).select(
        "acct_id", LABEL_COLUMN, "subset", "weight", "probability", "threshold", "label"
    )


def fit_ensemble(
    split_df: DataFrame,
    num_models: int = 5,
    settings: BoostingSettings = FAST_FIT_SETTINGS,
) -> DataFrame:
    """Train an ensemble on balanced samples of the ``train`` accounts, and aggregate its scores per account."""
    train_df = subset(split_df, "train")
    counts = class_counts(train_df)

    def fit_member(seed: int) -> TreeModel:
        return fit_trees(
            undersample(train_df, seed, counts),
            NUMERIC_FEATURES,
            replace(settings, seed=seed),
        )

    models = _fit_in_parallel(
        split_df.sparkSession,
        fit_member,
        range(settings.seed, settings.seed + num_models),
    )
    probability_exprs = {
        f"opinion_{model.model_id}": sigmoid(margin(split_df, model))
        for model in models
    }
    probability_cols = [F.col(name) for name in probability_exprs]
    return split_df.withColumns(probability_exprs).select(
        "acct_id",
        LABEL_COLUMN,
        "subset",
        (sum(probability_cols) / num_models).alias("probability"),
        F.array_min(F.array(*probability_cols)).alias("min_probability"),
        F.array_max(F.array(*probability_cols)).alias("max_probability"),
        sum(
            (probability >= DEFAULT_THRESHOLD).cast("int")
            for probability in probability_cols
        ).alias("votes"),
    )


def fit_with_neighbour_features(
    split_df: DataFrame, legs: DataFrame, settings: BoostingSettings = FAST_FIT_SETTINGS
) -> DataFrame:
    """Train with neighbour counts as additional features. Only alerts on ``train`` accounts are counted."""
    known_alerts = subset(split_df, "train").filter(F.col(LABEL_COLUMN) == 1)
    neighbour_counts = compute_alert_exposure(legs, known_alerts).select(
        "acct_id",
        "neighbours",
        F.col("alerted_neighbours").alias("known_alert_neighbours"),
    )
    extra_cols = neighbour_counts.columns[1:]
    features = materialize(split_df.join(neighbour_counts, "acct_id"))
    model = fit_trees(
        undersample(subset(features, "train"), settings.seed),
        [*NUMERIC_FEATURES, *extra_cols],
        settings,
    )
    return with_probability(features, model).select(
        "acct_id", LABEL_COLUMN, "subset", *extra_cols, "probability"
    )


def fit_out_of_time(
    raw: DataFrame,
    alerts: DataFrame,
    cutoff_day: int,
    settings: BoostingSettings = FAST_FIT_SETTINGS,
) -> DataFrame:
    """Train on data loaded up to and including ``cutoff_day``, and score the accounts not alerted by then."""
    is_known = F.col("load_day") <= cutoff_day
    labelled = materialize(
        with_labels(
            account_features(legs_from_raw(raw.filter(is_known))),
            alerts.filter(is_known),
        )
    )
    not_alerted = labelled.filter(F.col(LABEL_COLUMN) == 0).drop(
        LABEL_COLUMN, "alert_day"
    )

    counts = class_counts(labelled)
    if counts[1]:
        model = fit_trees(
            undersample(labelled, settings.seed, counts), NUMERIC_FEATURES, settings
        )
        scores = with_probability(not_alerted, model)
    else:
        scores = not_alerted.withColumn("probability", F.lit(0.0))
    outcomes = with_labels(scores, alerts.filter(~is_known))
    return outcomes.select(
        "acct_id", "txn_count", F.col(LABEL_COLUMN).alias("later_alert"), "probability"
    )

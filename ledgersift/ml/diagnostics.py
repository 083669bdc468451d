"""Diagnostics for stored models: error analysis, model disagreement, feature ablation and review queues."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import index_pairs, log_loss_from_logits, sigmoid
from ledgersift.ml.metrics import confusion_counts, classification_rates
from ledgersift.ml.scoring import margin, score
from ledgersift.ml.tree_model import TreeModel
from ledgersift.operators.features import (
    ALL_FEATURES,
    NUMERIC_FEATURES,
    feature_means,
    features_from_partial_totals,
    partial_totals,
)
from ledgersift.operators.labels import LABEL_COLUMN, with_labels
from ledgersift.operators.ordered import with_group_rank
from ledgersift.sources.scratch import Staged, materialize

REVIEW_SHARE = Fraction(1, 100)
REVIEW_FEATURES = ("txn_count", "total_amt", "night_txn_ratio", "last_txn")

_QUANTILE_ERROR = 0.001


def confusion_by_main_channel(
    legs: DataFrame, alerts: DataFrame, model: TreeModel
) -> DataFrame:
    """Compute a model's confusion matrix, grouped by each account's most used channel.

    The legs are scanned once: both the features and the main channel derive from totals per account and channel.
    """
    totals = materialize(partial_totals(legs, by=["channel_type"]))
    scored = score(
        with_labels(features_from_partial_totals(totals), alerts),
        model.aligned_to(ALL_FEATURES),
    )
    top_channel = F.min(F.struct(-F.col("txn_count"), "channel_type"))["channel_type"]
    main_channels = totals.groupBy("acct_id").agg(top_channel.alias("main_channel"))
    counts = (
        scored.join(main_channels, "acct_id")
        .groupBy("main_channel")
        .agg(*confusion_counts())
    )
    return counts.select(
        "*", *classification_rates("precision", "recall", "false_positive_rate")
    )


def compute_model_disagreement(
    labelled: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """For each pair of models, count the accounts flagged by both, only one or neither."""
    models = sorted(models, key=lambda model: model.model_id)
    probabilities = F.array(*(sigmoid(margin(labelled, model)) for model in models))
    thresholds = F.lit([model.threshold for model in models])
    model_ids = F.lit([model.model_id for model in models]).cast("array<bigint>")

    prob_a, prob_b = (F.get("probabilities", F.col(side)) for side in "ab")
    flagged_a = prob_a >= F.get(thresholds, F.col("a"))
    flagged_b = prob_b >= F.get(thresholds, F.col("b"))
    is_alerted = F.col(LABEL_COLUMN) == 1
    return (
        labelled.select(LABEL_COLUMN, probabilities.alias("probabilities"))
        .select("*", F.inline(index_pairs(len(models))))
        .groupBy(
            F.get(model_ids, F.col("a")).alias("model_a"),
            F.get(model_ids, F.col("b")).alias("model_b"),
        )
        .agg(
            F.count_if(flagged_a & flagged_b).alias("both_flag"),
            F.count_if(flagged_a & ~flagged_b).alias("only_a"),
            F.count_if(~flagged_a & flagged_b).alias("only_b"),
            F.count_if(~flagged_a & ~flagged_b).alias("neither_flag"),
            F.count_if(flagged_a & ~flagged_b & is_alerted).alias("only_a_alerted"),
            F.count_if(~flagged_a & flagged_b & is_alerted).alias("only_b_alerted"),
            F.avg(F.abs(prob_a - prob_b)).alias("mean_abs_diff"),
        )
    )


def run_feature_ablation(labelled: DataFrame, model: TreeModel) -> DataFrame:
    """Replace each feature in turn with its mean, and report its split count, the loss and the flipped labels."""
    labelled = materialize(labelled)
    splits = model.split_counts()
    means = feature_means(labelled, NUMERIC_FEATURES)
    margins = labelled.select(
        LABEL_COLUMN,
        margin(labelled, model).alias("base"),
        *(
            margin(labelled, model, {name: means[name]}).alias(name)
            for name in NUMERIC_FEATURES
            if splits[name]
        ),
    )
    stack_args = ", ".join(
        f"'{name}', {splits[name]}L, {name if splits[name] else 'base'}"
        for name in NUMERIC_FEATURES
    )
    base = F.col("base")
    ablated = F.col("ablated")
    actual = F.col(LABEL_COLUMN)
    is_flipped = (sigmoid(base) >= model.threshold) != (
        sigmoid(ablated) >= model.threshold
    )
    return (
        margins.selectExpr(
            LABEL_COLUMN,
            "base",
            f"stack({len(means)}, {stack_args}) AS (feature, split_count, ablated)",
        )
        .groupBy("feature", "split_count")
        .agg(
            F.avg(log_loss_from_logits(base, actual)).alias("base_loss"),
            F.avg(log_loss_from_logits(ablated, actual)).alias("ablated_loss"),
            F.count_if(is_flipped).alias("flipped_labels"),
        )
    )


def review_queue(scored: DataFrame, fraction: Fraction = REVIEW_SHARE) -> DataFrame:
    """Rank exactly the highest-risk ``fraction`` (rounded up) of the scored accounts that are not yet alerted.

    To avoid a full sort, rows are prefiltered on an approximate quantile. The quantile is lowered by
    more than its error bound, so the filter retains the whole queue.
    """
    output_cols = ["probability", "label", *REVIEW_FEATURES]
    candidates = Staged(
        scored.filter(F.col(LABEL_COLUMN) == 0).select("acct_id", *output_cols)
    )
    quantile = max(0.0, 1 - float(fraction) - 3 * _QUANTILE_ERROR)
    cutoff = min(
        candidates.rows.approxQuantile("probability", [quantile], _QUANTILE_ERROR),
        default=0.0,
    )
    top_candidates = candidates.rows.filter(F.col("probability") >= cutoff)
    return (
        with_group_rank(top_candidates, [], [-F.col("probability"), F.col("acct_id")])
        .filter(F.col("rank") <= math.ceil(fraction * candidates.count))
        .select("acct_id", F.col("rank").alias("queue_rank"), *output_cols)
    )

"""Binary classification metrics. Inputs have a ``probability`` or ``label`` column, and ``alert_flag``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import log_loss, safe_divide, sum_if
from ledgersift.ml.tree_model import DEFAULT_THRESHOLD
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.operators.ordered import TotalSpec, with_group_rank, running_totals

# Candidate decision thresholds, as percentages.
THRESHOLD_PCTS = range(10, 91, 5)
EARLY_STOPPING_PATIENCE = 100


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the ``tn``, ``fp``, ``fn`` and ``tp`` counts of the predicted ``label``."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [
        F.count_if(
            (F.col(LABEL_COLUMN) == actual) & (F.col("label") == predicted)
        ).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def classification_rates(*names: str) -> list[Column]:
    """Return expressions that derive the named metrics from confusion counts, treating 0/0 as 0."""
    tn, fp, fn, tp = (F.col(cell) for cell in ("tn", "fp", "fn", "tp"))
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "false_positive_rate": (fp, fp + tn),
    }
    return [safe_divide(*fractions[name]).alias(name) for name in names]


def threshold_sweep(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each candidate threshold.

    Accounts are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    is_alerted = F.col(LABEL_COLUMN) == 1
    when_clauses = " ".join(
        f"WHEN probability >= {pct} / 100 THEN {pct}"
        for pct in reversed(THRESHOLD_PCTS)
    )
    highest_threshold_met = F.expr(f"CASE {when_clauses} ELSE 0 END")
    is_flagged = F.col("reached") >= F.col("threshold_pct")
    return (
        scores.groupBy(*keys, LABEL_COLUMN, highest_threshold_met.alias("reached"))
        .count()
        .withColumn("threshold_pct", F.explode(F.lit(list(THRESHOLD_PCTS))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_if(is_flagged & is_alerted, "count").alias("tp"),
            sum_if(is_flagged & ~is_alerted, "count").alias("fp"),
            sum_if(~is_flagged & is_alerted, "count").alias("fn"),
            sum_if(~is_flagged & ~is_alerted, "count").alias("tn"),
        )
        .select("*", *classification_rates("precision", "recall", "f1"))
    )


def best_threshold(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the lowest threshold that maximises F1, with its metrics. Falls back to 0.5 if every F1 is 0."""
    threshold = F.col("threshold_pct") / 100
    f1 = F.col("f1")
    sort_key = F.struct(f1, (f1 > 0) | (threshold == DEFAULT_THRESHOLD), -threshold)
    best_struct = F.max_by(
        F.struct(threshold.alias("best_threshold"), "tn", "fp", "fn", "tp"), sort_key
    )
    best = (
        threshold_sweep(scores, keys)
        .groupBy(*keys)
        .agg(best_struct.alias("best"))
        .select(*keys, "best.*")
    )
    return best.select(
        *keys,
        "best_threshold",
        *classification_rates("f1", "precision", "recall", "accuracy"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def compute_score_metrics(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC, average precision, log-loss and Brier score from cumulative counts per distinct score."""
    probability = F.col("probability")
    alerted = F.col("alerted")
    normal = F.col("normal")
    counts_by_score = scores.groupBy(*keys, "probability").agg(
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("alerted"),
        F.count_if(F.col(LABEL_COLUMN) == 0).alias("normal"),
    )
    cumulative_counts = running_totals(
        counts_by_score.withColumn("descending", -probability),
        keys,
        ["descending"],
        alerted_so_far=TotalSpec("alerted"),
        normal_so_far=TotalSpec("normal"),
    )
    positives = F.sum(alerted)
    negatives = F.sum(normal)
    accounts = positives + negatives
    negatives_above = F.col("normal_so_far") - normal / 2
    precision = F.col("alerted_so_far") / (
        F.col("alerted_so_far") + F.col("normal_so_far")
    )
    losses = alerted * log_loss(probability, F.lit(1)) + normal * log_loss(
        probability, F.lit(0)
    )
    squared_errors = alerted * F.pow(1 - probability, 2) + normal * F.pow(
        probability, 2
    )
    return cumulative_counts.groupBy(*keys).agg(
        accounts.alias("accounts"),
        positives.alias("positives"),
        (
            1
            - F.try_divide(
                F.sum(alerted * negatives_above), positives.cast("double") * negatives
            )
        ).alias("roc_auc"),
        F.try_divide(F.sum(alerted * precision), positives).alias("average_precision"),
        (F.sum(losses) / accounts).alias("log_loss"),
        (F.sum(squared_errors) / accounts).alias("brier"),
    )


def gains_by_decile(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute alerts captured, lift and calibration per score decile, with the highest scores in decile 1."""
    df = scores.select(*keys, "acct_id", "probability", LABEL_COLUMN)
    decile = F.ceil(10 * F.col("rank") / F.col("group_rows")).cast("int")
    decile_stats = (
        with_group_rank(df, keys, [-F.col("probability"), F.col("acct_id")])
        .groupBy(*keys, decile.alias("decile"))
        .agg(
            F.count("*").alias("accounts"),
            F.sum(LABEL_COLUMN).alias("positives"),
            F.min("probability").alias("min_probability"),
            F.avg("probability").alias("avg_probability"),
            F.avg(LABEL_COLUMN).alias("alert_rate"),
        )
    )
    group_window = Window.partitionBy(*keys)
    total_positives = F.sum("positives").over(group_window)
    return decile_stats.select(
        "*",
        F.try_divide(
            F.col("alert_rate"), total_positives / F.sum("accounts").over(group_window)
        ).alias("lift"),
        F.try_divide(
            F.sum("positives").over(group_window.orderBy("decile")), total_positives
        ).alias("cumulative_recall"),
    )


def mark_early_stop(
    losses: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Apply early stopping to the ``log_loss`` of each ``model_id`` after each ``tree_no``.

    ``is_reached`` is true up to and including the first tree that comes ``patience`` trees after the
    best so far. ``is_best`` marks the earliest of those trees with the minimum loss.
    """
    model_window = Window.partitionBy("model_id")
    running_window = model_window.orderBy("tree_no")
    iteration = F.col("place")
    best_iteration = F.col("best_place")
    stop_iteration = F.min(
        F.when(iteration - best_iteration >= patience, iteration)
    ).over(model_window)
    return (
        losses.withColumn("place", F.row_number().over(running_window))
        .withColumn(
            "best_place",
            F.min(F.struct("log_loss", "place")).over(running_window)["place"],
        )
        .withColumn("is_reached", F.coalesce(iteration <= stop_iteration, F.lit(True)))
        .withColumn(
            "is_best",
            iteration
            == F.max(F.when(F.col("is_reached"), best_iteration)).over(model_window),
        )
        .drop("place", "best_place")
    )


def label_distribution(predictions: DataFrame) -> DataFrame:
    """Summarise a scored roster by predicted label: row count, share, mean probability and imputed row count."""
    label_stats = predictions.groupBy("label").agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("avg_probability"),
        F.count_if("is_imputed").alias("imputed_rows"),
    )
    by_frequency = running_totals(
        label_stats.withColumns({"rarity": -F.col("row_count"), "one": F.lit(1)}),
        [],
        ["rarity", "label"],
        rank=TotalSpec("one"),
        all_rows=TotalSpec("row_count", "group"),
    )
    return by_frequency.select(
        "label",
        "row_count",
        (F.col("row_count") / F.col("all_rows")).alias("share"),
        "avg_probability",
        "imputed_rows",
        F.col("rank").cast("int").alias("frequency_rank"),
    )

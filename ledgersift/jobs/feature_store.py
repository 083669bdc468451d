"""Features and scores updated incrementally from each batch of transfers, without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.ml.scoring import score
from ledgersift.ml.tree_model import TreeModel
from ledgersift.operators.features import (
    ALL_FEATURES,
    features_from_partial_totals,
    merge_totals,
    partial_totals,
)
from ledgersift.operators.ledger import list_delivery_days, legs_from_raw
from ledgersift.sources import files
from ledgersift.sources.batched_table import UpsertTable
from ledgersift.sources.scratch import materialize


class FeatureStore:
    """Account features, stored as mergeable partial aggregates.

    A batch (delivery) is all rows with the same ``load_day`` and must be merged in full. Merging is
    idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._totals = UpsertTable(
            spark, files.join(path, "totals"), key=["acct_id", "unusual_channel"]
        )

    def deliveries(self) -> set[int]:
        """Return the load days of the batches merged so far."""
        return self._totals.batches()

    def merge(self, raw: DataFrame) -> None:
        """Merge the unprocessed batches in ``raw``, rewriting only the affected accounts."""
        new_days = set(list_delivery_days(raw)) - self.deliveries()
        totals = partial_totals(
            legs_from_raw(raw.filter(F.col("load_day").isin(new_days)))
        )
        if new_days and self._totals.exists():
            new_totals = materialize(totals)
            existing_totals = self._totals.read(
                narrow=lambda df: df.join(new_totals, self._totals.key, "left_semi")
            )
            totals = merge_totals(
                existing_totals.unionByName(new_totals), self._totals.key
            )
        self._totals.write(totals, new_days)

    def features(self, touched_since: int | None = None) -> DataFrame:
        """Return features for all accounts, or only those with a leg loaded on or after ``touched_since``.

        ``merge_action`` shows whether the latest batch inserted the account, updated it or left it unchanged.
        """

        def filter_and_repartition(df: DataFrame) -> DataFrame:
            if touched_since is not None:
                affected_keys = df.filter(
                    F.col("last_load_day") >= touched_since
                ).select("acct_id")
                df = df.join(affected_keys, "acct_id", "left_semi")
            # Selecting the latest rows and aggregating per account can then share one shuffle.
            return df.repartition("acct_id")

        totals = self._totals.read(narrow=filter_and_repartition)
        latest_day = max(self.deliveries(), default=None)
        action = (
            F.when(F.col("first_load_day") == latest_day, "inserted")
            .when(F.col("last_load_day") == latest_day, "updated")
            .otherwise("unchanged")
        )
        return features_from_partial_totals(totals).select(
            "acct_id", *ALL_FEATURES, action.alias("merge_action")
        )


class ScoreStore:
    """Stores one model's current and previous score for each account in a feature store."""

    def __init__(self, store: FeatureStore, model: TreeModel) -> None:
        self._store, self._model = store, model
        path = files.join(store.path, f"scores-of-model-{model.model_id}")
        self._scores = UpsertTable(store.spark, path, key=["acct_id"])

    def refresh(self) -> None:
        """Rescore the accounts affected by batches merged since the last refresh."""
        new_days = self._store.deliveries() - self._scores.batches()
        if not self._scores.exists():
            null_score_cols = (
                "double(NULL) AS old_probability",
                "int(NULL) AS old_label",
            )
            accounts = self._store.features().selectExpr("*", *null_score_cols)
        elif new_days:
            affected = materialize(self._store.features(touched_since=min(new_days)))
            existing = self._scores.read(
                narrow=lambda df: df.join(affected, "acct_id", "left_semi")
            )
            old_scores = existing.selectExpr(
                "acct_id", "probability AS old_probability", "label AS old_label"
            )
            accounts = affected.join(old_scores, "acct_id", "left")
        else:
            return
        delivery = F.lit(max(new_days, default=None)).cast("int").alias("delivery")
        scored = score(accounts, self._model.aligned_to(ALL_FEATURES)).select(
            "acct_id", "probability", "label", "old_probability", "old_label", delivery
        )
        self._scores.write(scored, new_days)

    def scores(self) -> DataFrame:
        """Return the current probability and label of every account."""
        return self._scores.read().select("acct_id", "probability", "label")

    def changes(self, load_day: int | None) -> DataFrame:
        """Return old and new scores for the accounts last scored by the refresh that followed ``load_day``."""
        old, new = F.col("old_label"), F.col("label")
        outcome = (
            F.when(old.isNull(), "new")
            .when(old < new, "raised")
            .when(old > new, "cleared")
            .otherwise("same")
        )
        rescored = self._scores.read().filter(F.col("delivery") == load_day)
        return rescored.select(
            "acct_id",
            "old_probability",
            "old_label",
            F.col("probability").alias("new_probability"),
            new.alias("new_label"),
            outcome.alias("outcome"),
        )

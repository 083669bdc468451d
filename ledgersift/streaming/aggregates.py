"""Stateful streaming aggregations. Spark manages the state, and each micro-batch upserts only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import UNKNOWN_CODE
from ledgersift.functions.times import SECONDS_PER_HOUR, truncate_to_period
from ledgersift.ml.scoring import score
from ledgersift.ml.tree_model import TreeModel
from ledgersift.operators.features import (
    features_from_totals,
    leg_totals,
    unusual_channel,
)
from ledgersift.operators.ledger import legs_from_raw, clean_transfers
from ledgersift.operators.roster import roster_keys
from ledgersift.sources.batched_table import UpsertTable
from ledgersift.sources.scratch import materialize
from ledgersift.streaming.job import StreamJob


def _running_features(legs_df: DataFrame) -> DataFrame:
    """Aggregate account features. Streaming has no distinct count, so the few unusual channel codes are kept in a set."""
    unusual_channel_count = F.size(F.collect_set(unusual_channel())).alias(
        "unusual_channels"
    )
    return features_from_totals(
        legs_df.groupBy("acct_id").agg(*leg_totals(), unusual_channel_count)
    )


class AccountFeatureStream(StreamJob):
    """Incrementally updates the account feature table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(UpsertTable(spark, path, key=["acct_id"]))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return _running_features(legs_from_raw(raw_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, [batch_id])


class RosterScoreStream(StreamJob):
    """Rescores a roster account whenever one of its transfers arrives.

    State is kept for all accounts, so one added to the roster on restart is scored on its full history.
    """

    def __init__(
        self, spark: SparkSession, path: str, roster: DataFrame, model: TreeModel
    ) -> None:
        super().__init__(UpsertTable(spark, path, key=["acct_id"]))
        self._watched = materialize(roster_keys(roster).select("acct_id"))
        self._model = model

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return _running_features(legs_from_raw(raw_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        roster_features_df = batch_df.join(self._watched, "acct_id", "left_semi")
        scores_df = score(roster_features_df, self._model).select(
            "acct_id", "txn_count", "probability", "label"
        )
        self.table.write(scores_df, [batch_id])


class HourlyChannelStream(StreamJob):
    """Aggregates transfer counts, amounts and unknown payee type counts by event-time hour and channel."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(UpsertTable(spark, path, key=["hour_start", "channel_type"]))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        hour_start = truncate_to_period(F.col("txn_ts"), SECONDS_PER_HOUR)
        return (
            clean_transfers(raw_df)
            .groupBy(hour_start.alias("hour_start"), "channel_type")
            .agg(
                F.count("*").alias("txn_count"),
                F.sum("amount").alias("total_amt"),
                F.max("amount").alias("max_amt"),
                F.count_if(F.col("to_acct_type") == UNKNOWN_CODE).alias(
                    "unknown_payee_count"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df.filter(F.col("hour_start").isNotNull()), [batch_id])

"""Incremental sessionization of account activity, where late-arriving legs can extend or merge sessions."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.functions.times import day_number, truncate_to_period, seconds_interval
from ledgersift.operators.joins import hot_key_condition, with_bloom_match
from ledgersift.operators.ledger import clean_transfers, filter_without_pushdown
from ledgersift.operators.partitions import find_shared_digests, num_tasks_for_rows
from ledgersift.sources.batched_table import DELETED_COLUMN, UpsertTable
from ledgersift.sources.scratch import Staged
from ledgersift.streaming.job import StreamJob

SESSION_GAP_SECONDS = 1_800

_MEASURES = ("legs", "in_amt", "out_amt")

# Sentinel partition for the rare sessions that cross midnight at least twice. It is not a valid day number.
_LONG_SESSION_PARTITION = -(2**31)


class SessionStream(StreamJob):
    """Maintains each account's sessions: sequences of legs with gaps of at most ``quiet_seconds``.

    Spark's built-in session windows emit a session only after the watermark has finalized it, so this
    job merges each micro-batch into the stored sessions instead. Sessions are partitioned by start day,
    and a batch reads only the partitions around its own days, plus the long-session partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, quiet_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        start_day = day_number(F.col("session_start"))
        end_day = day_number(F.col("session_end"))
        partition_expr = F.when(end_day - start_day <= 1, start_day).otherwise(
            _LONG_SESSION_PARTITION
        )
        super().__init__(
            UpsertTable(
                spark, path, key=["acct_id", "session_start"], part=partition_expr
            )
        )
        self._quiet_seconds = quiet_seconds

    def transform(self, raw_df: DataFrame) -> DataFrame:
        timestamped_df = filter_without_pushdown(
            clean_transfers(raw_df), "txn_ts IS NOT NULL"
        )
        return timestamped_df.select("from_acct", "to_acct", "amount", "txn_ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        gap = seconds_interval(self._quiet_seconds)
        txn_ts = F.col("txn_ts")
        day_range = F.array(day_number(txn_ts - gap), day_number(txn_ts + gap))
        unpivot_expr = (
            "stack(2, from_acct, 'out', to_acct, 'in') AS (acct_id, direction)"
        )
        with Staged(
            batch_df, reaches=F.collect_set(day_range)
        ) as staged_batch, ExitStack() as exit_stack:
            legs_df = staged_batch.rows.selectExpr(
                unpivot_expr, "amount", "txn_ts"
            ).filter("acct_id IS NOT NULL")
            partial_sessions_df = self._pieces(legs_df).withColumn(
                "is_new", F.lit(True)
            )
            if self.table.exists():
                stored_sessions = exit_stack.enter_context(
                    self._stored_around(legs_df, staged_batch.metrics["reaches"])
                )
                partial_sessions_df = partial_sessions_df.unionByName(
                    stored_sessions.rows.withColumn("is_new", F.lit(False))
                )
            changes_df = self._changes_by_day(
                partial_sessions_df,
                num_tasks_for_rows(self.spark, 2 * staged_batch.count),
            )
            self.table.write(changes_df, [batch_id], is_laid_out=True)

    def result(self) -> DataFrame:
        return self.table.read_rarely_replaced()

    def _pieces(self, legs_df: DataFrame) -> DataFrame:
        """Convert legs to partial sessions, one per leg. Only hot keys are worth pre-aggregating."""
        is_hot_key = hot_key_condition(legs_df, ["acct_id"])
        single_leg_sessions_df = legs_df.filter(~is_hot_key).selectExpr(
            "acct_id",
            "txn_ts AS session_start",
            "txn_ts AS session_end",
            "1L AS legs",
            "if(direction = 'in', amount, 0D) AS in_amt",
            "if(direction = 'out', amount, 0D) AS out_amt",
        )
        return single_leg_sessions_df.unionByName(
            self._fragments(legs_df.filter(is_hot_key))
        )

    def _fragments(self, legs_df: DataFrame) -> DataFrame:
        """Pre-aggregate legs into time buckets one session gap wide, since legs in a bucket always share a session.

        This limits skew: even the busiest account then has only a few dozen rows per day to sort.
        """
        is_outgoing = F.col("direction") == "out"
        txn_ts = F.col("txn_ts")
        return (
            legs_df.filter(txn_ts.isNotNull())
            .groupBy(
                "acct_id", truncate_to_period(txn_ts, self._quiet_seconds).alias("slot")
            )
            .agg(
                F.min(txn_ts).alias("session_start"),
                F.max(txn_ts).alias("session_end"),
                F.count("*").alias("legs"),
                sum_if(~is_outgoing, "amount").alias("in_amt"),
                sum_if(is_outgoing, "amount").alias("out_amt"),
            )
            .drop("slot")
        )

    def _leaves_its_day(self, start: Column, end: Column) -> Column:
        """Return whether a session, padded by the session gap, crosses a day boundary."""
        gap = seconds_interval(self._quiet_seconds)
        return day_number(start - gap) != day_number(end + gap)

    def _stored_around(
        self, legs_df: DataFrame, day_ranges: Sequence[Sequence[int]]
    ) -> Staged:
        """Read the stored sessions that may merge with the legs: those of the same account and day, or near midnight."""
        start = F.col("session_start")
        end = F.col("session_end")
        partitions = {
            day
            for first_day, last_day in day_ranges
            for day in range(first_day - 1, last_day + 1)
        } | {_LONG_SESSION_PARTITION}

        def hash_account_day(timestamp: Column) -> Column:
            return F.xxhash64("acct_id", day_number(timestamp)).alias("digest")

        # Sessions only grow, so this filter never keeps a stale version while dropping a newer one.
        def filter_merge_candidates(sessions_df: DataFrame) -> DataFrame:
            hashes_df = legs_df.select(
                hash_account_day(F.col("txn_ts")), F.lit(True)
            ).union(sessions_df.select(hash_account_day(start), F.lit(False)))
            shared_hashes = exit_stack.enter_context(find_shared_digests(hashes_df))
            flagged_df = with_bloom_match(
                sessions_df.select("*", hash_account_day(start)),
                shared_hashes.rows,
                ["digest"],
            )
            return flagged_df.filter(
                F.col("may_match") | self._leaves_its_day(start, end)
            ).select(sessions_df.columns)

        with ExitStack() as exit_stack:
            return Staged(self.table.read(partitions, filter_merge_candidates))

    def _changes_by_day(
        self, partial_sessions_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return the upserts and deletes for the table, clustered by day.

        Partial sessions are first merged within each day they span, which finalizes nearly all sessions in
        their output partition. Only those near midnight are shuffled again and merged across days.
        """
        start_day = day_number(F.col("session_start"))
        end_day = day_number(F.col("session_end"))
        daily_keys = ["day", "acct_id"]
        partitioned_df = partial_sessions_df.withColumn(
            "day", F.explode(F.sequence(start_day, end_day))
        ).repartitionByRange(num_partitions, *daily_keys)
        merged_end = F.max("session_end").over(
            Window.partitionBy(*daily_keys, "merged_start")
        )
        sessionized_df = self._placed(partitioned_df, daily_keys).withColumn(
            "is_open", self._leaves_its_day(F.col("merged_start"), merged_end)
        )
        day_boundary_df = sessionized_df.filter(
            F.col("is_open") & (F.col("day") == start_day)
        ).select(partial_sessions_df.columns)
        cross_day_changes_df = self._changes(
            self._placed(day_boundary_df, ["acct_id"]), ["acct_id"]
        ).withColumn("day", start_day)
        intraday_changes_df = self._changes(
            sessionized_df.filter("NOT is_open"), daily_keys
        )
        return intraday_changes_df.unionByName(
            cross_day_changes_df.hint("rebalance", "day")
        ).drop("day")

    def _placed(self, partial_sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each partial session to a merged session within ``keys``, identified by ``merged_start``."""
        start = F.col("session_start")
        ordered_window = Window.partitionBy(*keys).orderBy(start, "is_new")
        max_previous_end = F.max("session_end").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.coalesce(
            start <= max_previous_end + seconds_interval(self._quiet_seconds),
            F.lit(False),
        )
        return partial_sessions_df.withColumn(
            "opens", F.when(~is_within_gap, start)
        ).withColumn(
            "merged_start",
            F.max("opens").over(
                ordered_window.rangeBetween(Window.unboundedPreceding, 0)
            ),
        )

    def _changes(self, sessionized_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return upserts for sessions containing new legs, and tombstones for the stored sessions they supersede."""
        start = F.col("session_start")
        is_new = F.col("is_new")
        is_superseded = ~is_new & (start != F.col("merged_start"))
        change_rows = F.stack(
            F.lit(2),
            F.col("merged_start"),
            F.lit(False),
            F.when(is_superseded, start),
            F.lit(True),
        )
        return (
            sessionized_df.select(
                *keys,
                "session_end",
                *_MEASURES,
                is_new,
                change_rows.alias("session_start", DELETED_COLUMN),
            )
            .filter(start.isNotNull())
            .groupBy(*keys, start, DELETED_COLUMN)
            .agg(
                F.max("session_end").alias("session_end"),
                *(F.sum(name).alias(name) for name in _MEASURES),
                F.bool_or(is_new).alias("is_new"),
            )
            .filter(is_new | F.col(DELETED_COLUMN))
            .drop("is_new")
        )

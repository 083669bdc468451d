"""Append-only streaming jobs: deduplicated transfers, notifications for reported accounts, and returned payments.

The state these jobs need grows with the full history, which is too large for a state store. They
query their own Parquet tables instead, pruning to the day partitions that a micro-batch can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.times import SECONDS_PER_DAY, day_number, seconds_interval
from ledgersift.operators.joins import lookup, apply_bloom_filter
from ledgersift.operators.labels import reported_accounts
from ledgersift.operators.ledger import (
    legs_from_raw,
    filter_valid_payments,
    clean_transfers,
)
from ledgersift.operators.partitions import find_shared_digests, num_tasks_for_rows
from ledgersift.sources import files
from ledgersift.sources.batched_table import BatchedTable
from ledgersift.sources.inputs import TRANSFER_DEDUP_COLUMNS
from ledgersift.sources.scratch import Staged
from ledgersift.streaming.job import StreamJob


def _read_stored_near_batch(
    table: BatchedTable, arrived: Staged, reach: int = 0
) -> DataFrame:
    """Read the partitions within ``reach`` days of any day in the batch's ``days`` metric."""
    return table.read(
        {
            day + offset
            for day in arrived.metrics["days"]
            for offset in range(-reach, reach + 1)
        }
    )


@contextmanager
def _deduplicate_against_table(
    table: BatchedTable, arrived: Staged, day: str
) -> Iterator[DataFrame]:
    """Yield the batch's distinct rows not already in the table (null-safe comparison), range-partitioned by ``day``.

    A hash prefilter eliminates nearly all stored rows. A single full-row shuffle then removes
    duplicates, both within the batch and against the table, and clusters the rows by day.
    """
    batch_df = arrived.rows
    range_columns = [day, *batch_df.drop(day).columns]

    def select_distinct_new_rows(flagged_df: DataFrame) -> DataFrame:
        partitioned_df = flagged_df.repartitionByRange(
            num_tasks_for_rows(table.spark, arrived.count), *range_columns
        )
        return (
            partitioned_df.groupBy(batch_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    incoming_df = batch_df.withColumn("is_new", F.lit(True))
    if not table.exists():
        yield select_distinct_new_rows(incoming_df)
        return
    row_hash = F.xxhash64(*batch_df.columns).alias("digest")
    stored_df = _read_stored_near_batch(table, arrived).select(
        *batch_df.columns, row_hash
    )
    with find_shared_digests(
        incoming_df.select(row_hash, "is_new").union(
            stored_df.select("digest", F.lit(False))
        )
    ) as shared_hashes:
        candidates_df = apply_bloom_filter(
            stored_df, shared_hashes.rows, ["digest"]
        ).select(*batch_df.columns, F.lit(False))
        yield select_distinct_new_rows(
            incoming_df.union(candidates_df) if shared_hashes.count else incoming_df
        )


class DistinctTransferStream(StreamJob):
    """Deduplicates incoming transfers, regardless of how often or how late the source redelivers them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(BatchedTable(spark, path, part=F.col("txn_date")))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(*TRANSFER_DEDUP_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with Staged(batch_df, days=F.collect_set("txn_date")) as staged_batch:
            with _deduplicate_against_table(
                self.table, staged_batch, "txn_date"
            ) as deduplicated_df:
                self.table.write(deduplicated_df, [batch_id], is_laid_out=True)


class AlertedLegStream(StreamJob):
    """Emits a notification for every leg of an account on or after the day it was first reported."""

    def __init__(self, spark: SparkSession, path: str, alerts: DataFrame) -> None:
        super().__init__(BatchedTable(spark, path))
        self._reported = Staged(reported_accounts(alerts))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        legs_df = legs_from_raw(raw_df)
        return legs_df.select(
            "acct_id",
            "direction",
            "counterparty",
            "amount",
            "currency_type",
            "txn_date",
            "txn_ts",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_days_df = self._reported.rows.select("acct_id", "alert_day")
        reported_legs_df = lookup(
            batch_df, alert_days_df, "acct_id", "inner", size=self._reported.count
        )
        self.table.write(
            reported_legs_df.filter("alert_day IS NULL OR txn_date >= alert_day"),
            [batch_id],
        )


class ReturnedTransferStream(StreamJob):
    """Detects payments returned in the same amount within 24 hours, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(BatchedTable(spark, path))
        self._seen = BatchedTable(spark, files.join(path, "seen"), part=F.col("day"))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return filter_valid_payments(clean_transfers(raw_df)).select(
            "from_acct", "to_acct", "currency_type", "amount", "txn_ts"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.withColumn("day", day_number(F.col("txn_ts")))
        with Staged(payments_df, days=F.collect_set("day")) as staged_batch:
            with _deduplicate_against_table(
                self._seen, staged_batch, "day"
            ) as deduplicated_df:
                self._seen.write(
                    deduplicated_df.withColumn("batch", F.lit(batch_id)),
                    [batch_id],
                    is_laid_out=True,
                )
            # Match against the stored payments so that a failure between the two writes loses no matches.
            with _find_return_candidates(
                _read_stored_near_batch(self._seen, staged_batch, reach=1)
            ) as candidates:
                self.table.write(_new_matches(candidates.rows, batch_id), [batch_id])


def _find_return_candidates(payments: DataFrame) -> Staged:
    """Prefilter by hash to payments that may have a same-amount payment in the reverse direction. No match is lost."""
    account_columns = ["from_acct", "to_acct"]
    hashed_df = payments.withColumn(
        "digest",
        F.xxhash64(
            F.least(*account_columns),
            F.greatest(*account_columns),
            "currency_type",
            "amount",
        ),
    )
    with find_shared_digests(
        hashed_df.selectExpr("digest", "from_acct < to_acct")
    ) as shared_hashes:
        return Staged(
            apply_bloom_filter(hashed_df, shared_hashes.rows, ["digest"]).drop("digest")
        )


def _new_matches(payments: DataFrame, batch_id: int) -> DataFrame:
    """Find the (payment, return) pairs in which at least one side arrived in this batch."""
    txn_ts = F.col("txn_ts")
    other_ts = F.col("other_ts")
    nearby_days = F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))
    new_payments_df = payments.filter(F.col("batch") == batch_id).withColumn(
        "day", nearby_days
    )
    reversed_df = payments.select(
        F.col("to_acct").alias("from_acct"),
        F.col("from_acct").alias("to_acct"),
        "currency_type",
        "amount",
        "day",
        txn_ts.alias("other_ts"),
        (F.col("batch") != batch_id).alias("came_earlier"),
    )
    is_original = txn_ts < other_ts
    one_day = seconds_interval(SECONDS_PER_DAY)
    # A pair within one batch joins in both directions; emit it only for the earlier payment to avoid duplicates.
    is_match = other_ts.between(txn_ts - one_day, txn_ts + one_day) & (
        is_original | ((txn_ts > other_ts) & F.col("came_earlier"))
    )
    return (
        new_payments_df.join(
            reversed_df, ["from_acct", "to_acct", "currency_type", "amount", "day"]
        )
        .filter(is_match)
        .select(
            F.when(is_original, F.col("from_acct"))
            .otherwise(F.col("to_acct"))
            .alias("from_acct"),
            F.when(is_original, F.col("to_acct"))
            .otherwise(F.col("from_acct"))
            .alias("to_acct"),
            "currency_type",
            "amount",
            F.least(txn_ts, other_ts).alias("sent_at"),
            F.greatest(txn_ts, other_ts).alias("returned_at"),
        )
    )

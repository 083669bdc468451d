"""A table with one row per reported account, updated incrementally from alert batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.labels import clean_alert_keys
from ledgersift.operators.ledger import list_delivery_days
from ledgersift.sources.batched_table import UpsertTable


class AlertRegistry:
    """Stores each account's report dates and the first and last load day on which it appeared.

    Merging uses only set union, min and max, so it is idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, key=["acct_id"])

    def upsert(self, alerts: DataFrame) -> None:
        """Upsert the accounts from batches in ``alerts`` that have not been processed yet."""
        new_days = set(list_delivery_days(alerts)) - self._table.batches()
        reports = clean_alert_keys(
            alerts.filter(F.col("load_day").isin(new_days))
        ).select(
            "acct_id",
            "event_date",
            F.col("load_day").alias("first_load_day"),
            F.col("load_day").alias("last_load_day"),
        )
        if self._table.exists():
            affected_keys = reports.select("acct_id").distinct()
            existing = self._table.read(
                narrow=lambda df: df.join(affected_keys, "acct_id", "left_semi")
            )
            existing_reports = existing.withColumn(
                "event_date", F.explode_outer("event_dates")
            ).drop("event_dates")
            reports = reports.unionByName(existing_reports)
        accounts = reports.groupBy("acct_id").agg(
            F.collect_set("event_date").alias("event_dates"),
            F.min("first_load_day").alias("first_load_day"),
            F.max("last_load_day").alias("last_load_day"),
        )
        self._table.write(accounts, new_days)

    def read(self) -> DataFrame:
        """Return each account's first and last report date, number of report days, and first and last load day."""
        return self._table.read().select(
            "acct_id",
            F.array_min("event_dates").alias("first_event_date"),
            F.array_max("event_dates").alias("last_event_date"),
            F.size("event_dates").cast("long").alias("report_days"),
            "first_load_day",
            "last_load_day",
        )

"""Incremental totals per day and currency that handle late-arriving transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.operators.ledger import clean_transfers
from ledgersift.sources import files

_SCHEMA = (
    "currency_type string, txn_count bigint, total_amt double, accounts bigint, late_count bigint, "
    "written_for int, txn_date int"
)


def compute_daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate transfer count, total amount, distinct accounts (either side) and late rows by day and currency."""
    legs = clean_transfers(raw).select(
        "*", F.posexplode(F.array("from_acct", "to_acct")).alias("side", "acct")
    )
    is_payer = F.col("side") == 0
    return legs.groupBy("txn_date", "currency_type").agg(
        F.count_if(is_payer).alias("txn_count"),
        sum_if(is_payer, "amount").alias("total_amt"),
        F.count_distinct("acct").alias("accounts"),
        F.count_if(is_payer & (F.col("load_day") > F.col("txn_date"))).alias(
            "late_count"
        ),
    )


class DailyTotalsStore:
    """Daily totals partitioned by ``txn_date``, with a manifest of the batches already processed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.days_path = files.join(path, "days")
        self._note = files.join(path, "deliveries.txt")

    def update(self, raw: DataFrame) -> list[int]:
        """Overwrite the partitions affected by new batches and return their dates. ``raw`` must hold all batches.

        Distinct counts are not additive, so the affected dates are recomputed; the date filter is pushed down
        to the scan. The manifest is written last, so an interrupted update can safely be rerun.
        """
        processed_days = [
            int(day) for day in (files.read_text(self.spark, self._note) or "").split()
        ]
        new_rows = raw.filter(~F.col("load_day").isin(processed_days))
        new_days, affected_dates = new_rows.agg(
            F.collect_set("load_day"), F.collect_set("txn_date")
        ).first()
        if processed_days and not affected_dates:
            return []

        totals = compute_daily_totals(
            raw.filter(F.col("txn_date").isin(affected_dates))
        )
        (
            totals.withColumn(
                "written_for", F.lit(max(new_days, default=None)).cast("int")
            )
            .repartition(self.spark.sparkContext.defaultParallelism, "txn_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("txn_date")
            .parquet(self.days_path)
        )
        files.write_text(
            self.spark,
            self._note,
            " ".join(map(str, sorted(processed_days + new_days))),
        )
        return sorted(affected_dates)

    def read(self) -> DataFrame:
        """Return the stored totals. ``written_for`` is the latest load day in the update that wrote the partition."""
        totals = self.spark.read.schema(_SCHEMA).parquet(self.days_path)
        return totals.select("txn_date", *totals.drop("txn_date").columns)

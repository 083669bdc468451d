"""Account balance statistics derived from opening deposits and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import clean_amount, clean_code, clean_key
from ledgersift.functions.numeric import sum_if


def balance_profile(transfers: DataFrame, deposits: DataFrame) -> DataFrame:
    """Compute the opening amount and end-of-day balance statistics per account and currency.

    Statistics cover the full date range of ``transfers``, so the result is empty if there are no transfers.
    ``deposits`` holds raw ``acct``, ``currency_type`` and ``balance`` columns. A balance is computed only on
    the days it changes, and is weighted by the number of days it lasts. Window partitions hold at most one
    row per day, regardless of the account's transaction volume.
    """
    date_range = transfers.agg(F.min("txn_date"), F.max("txn_date")).first()
    first_day, last_day = (F.lit(day).cast("long") for day in date_range)
    # Also emit a zero change on the first day for both sides of a transfer, so every balance starts on that day.
    balance_changes = (
        transfers.withColumns(
            {"amount": F.expr("if(is_self = 1, 0, amount)"), "first_day": first_day}
        )
        .selectExpr(
            "*", "stack(2, from_acct, -amount, to_acct, amount) AS (acct_id, signed)"
        )
        .selectExpr(
            "acct_id",
            "currency_type",
            "stack(2, bigint(txn_date), signed, first_day, 0D) AS (day, change)",
        )
        .withColumn("opening", F.lit(0.0))
    )
    deposit = clean_amount(F.col("balance"))
    opening_balances = deposits.select(
        clean_key(F.col("acct")),
        clean_code(F.col("currency_type")),
        first_day,
        deposit,
        deposit,
    )

    window = Window.partitionBy("acct_id", "currency_type").orderBy("day")
    balance, days = F.col("balance"), F.col("days")
    return (
        balance_changes.union(opening_balances)
        .filter("acct_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("acct_id", "currency_type", "day")
        .agg(F.sum("change").alias("change"), F.sum("opening").alias("opening"))
        .withColumn("balance", F.round(F.sum("change").over(window), 2))
        .withColumn(
            "days", F.coalesce(F.lead("day").over(window), last_day + 1) - F.col("day")
        )
        .groupBy("acct_id", "currency_type")
        .agg(
            F.sum("opening").alias("opening_amt"),
            F.max_by(balance, "day").alias("closing_amt"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            (F.sum(balance * days) / F.sum(days)).alias("avg_balance"),
            sum_if(balance < 0, days).alias("overdrawn_days"),
        )
    )

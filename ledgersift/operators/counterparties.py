"""Counterparty metrics per account.

Legs are pre-aggregated by account and counterparty, which mitigates skew by spreading a hub account's legs
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import safe_divide, sum_if
from ledgersift.operators.joins import lookup
from ledgersift.operators.partitions import split_hot_keys


def aggregate_by_counterparty(legs: DataFrame) -> DataFrame:
    """Aggregate legs by account and counterparty, including null counterparties and self-transfers."""
    is_out = F.col("direction") == "out"
    return legs.groupBy("acct_id", "counterparty").agg(
        F.count("*").alias("legs"),
        F.count_if(is_out).alias("out_legs"),
        sum_if(is_out, "amount").alias("sent_amt"),
        sum_if(~is_out, "amount").alias("received_amt"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def counterparty_diversity(legs: DataFrame) -> DataFrame:
    """Compute each account's distinct counterparty, payer and payee counts, and its top counterparty's leg share."""
    regular_legs, hot_legs = split_hot_keys(legs, ["acct_id"])
    return _aggregate_diversity(regular_legs).union(_aggregate_diversity(hot_legs))


def _aggregate_diversity(legs: DataFrame) -> DataFrame:
    has_counterparty = F.col("counterparty").isNotNull()
    counterparty_legs = F.when(has_counterparty, F.col("legs"))
    return (
        aggregate_by_counterparty(legs)
        .groupBy("acct_id")
        .agg(
            F.count_if(has_counterparty).alias("counterparty_nunique"),
            F.count_if(has_counterparty & (F.col("legs") > F.col("out_legs"))).alias(
                "payer_nunique"
            ),
            F.count_if(has_counterparty & (F.col("out_legs") > 0)).alias(
                "payee_nunique"
            ),
            safe_divide(F.max(counterparty_legs), F.sum(counterparty_legs)).alias(
                "top_counterparty_share"
            ),
        )
    )


def top_counterparties(legs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's most frequent counterparties with amounts sent and received, breaking ties by key."""
    rank_window = Window.partitionBy("acct_id").orderBy(F.desc("legs"), "counterparty")
    non_self_pairs = aggregate_by_counterparty(legs).filter(
        F.col("counterparty") != F.col("acct_id")
    )
    ranked = non_self_pairs.select(
        "acct_id",
        F.row_number().over(rank_window).alias("counterparty_rank"),
        *(
            "counterparty",
            "legs",
            "sent_amt",
            "received_amt",
            "first_date",
            "last_date",
        ),
    )
    # Spark also applies this limit before the shuffle (WindowGroupLimit), so a hub shuffles few rows per task.
    return ranked.filter(F.col("counterparty_rank") <= top_n)


def daily_fan_in_out(legs: DataFrame) -> DataFrame:
    """Count distinct payers and payees per account and day, and how many are first-time counterparties."""
    is_out = F.col("direction") == "out"
    paid_in = F.col("paid_in")
    paid_out = F.col("paid_out")
    first_date = F.min("txn_date").over(Window.partitionBy("acct_id", "counterparty"))
    # A pair's history is symmetric, so compute it once for the smaller key and mirror it for the other account.
    mirror_expr = "stack(2, acct_id, paid_in, paid_out, counterparty, paid_out, paid_in) AS (acct_id, paid_in, paid_out)"
    return (
        legs.filter(F.col("acct_id") < F.col("counterparty"))
        .groupBy("acct_id", "counterparty", "txn_date")
        .agg(F.bool_or(~is_out).alias("paid_in"), F.bool_or(is_out).alias("paid_out"))
        .withColumn("is_new", F.col("txn_date") == first_date)
        .selectExpr("txn_date", "is_new", mirror_expr)
        .groupBy("acct_id", "txn_date")
        .agg(
            F.count_if(paid_in).alias("payers"),
            F.count_if(paid_out).alias("payees"),
            F.count_if(paid_in & F.col("is_new")).alias("new_payers"),
            F.count_if(paid_out & F.col("is_new")).alias("new_payees"),
        )
    )


def compute_alert_exposure(legs: DataFrame, alerted: DataFrame) -> DataFrame:
    """Count each account's neighbours and ``alerted`` neighbours, and sum the amounts exchanged with the latter."""
    alert_flags = alerted.select(
        F.col("acct_id").alias("counterparty"), F.lit(True).alias("is_alerted")
    )
    is_neighbour = F.col("counterparty") != F.col("acct_id")
    is_alerted_neighbour = is_neighbour & F.col("is_alerted")
    return (
        lookup(
            aggregate_by_counterparty(legs),
            alert_flags,
            "counterparty",
            skewed_like=legs,
        )
        .groupBy("acct_id")
        .agg(
            F.count_if(is_neighbour).alias("neighbours"),
            F.count_if(is_alerted_neighbour).alias("alerted_neighbours"),
            safe_divide(
                F.count_if(is_alerted_neighbour), F.count_if(is_neighbour)
            ).alias("alerted_share"),
            sum_if(is_alerted_neighbour, "received_amt").alias("amt_from_alerted"),
            sum_if(is_alerted_neighbour, "sent_amt").alias("amt_to_alerted"),
        )
    )

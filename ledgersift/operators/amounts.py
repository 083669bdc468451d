"""Transaction amount metrics: flows per currency, robust statistics and comparisons with payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.functions.times import SECONDS_PER_HOUR, seconds_between
from ledgersift.operators.features import MEAN_EPSILON
from ledgersift.operators.joins import lookup
from ledgersift.operators.ledger import filter_without_pushdown
from ledgersift.operators.ordered import (
    TotalSpec,
    apply_by_group_size,
    running_totals_by_time,
)
from ledgersift.operators.quantiles import array_quantile, exact_quantiles, value_counts
from ledgersift.sources.scratch import Checkpointed

AMOUNT_QUANTILES = {
    "p25_amt": 0.25,
    "median_amt": 0.5,
    "p75_amt": 0.75,
    "p95_amt": 0.95,
}


def flows_by_currency(legs: DataFrame) -> DataFrame:
    """Compute the count, sum and max amount of incoming and outgoing legs per account and currency."""
    agg_exprs = []
    for direction in ("in", "out"):
        matches_direction = F.col("direction") == direction
        agg_exprs += [
            F.count_if(matches_direction).alias(f"{direction}_count"),
            sum_if(matches_direction, "amount").alias(f"{direction}_amt"),
            F.max(F.when(matches_direction, F.col("amount"))).alias(f"{direction}_max"),
        ]
    leg_count = F.col("in_count") + F.col("out_count")
    flows = legs.groupBy("acct_id", "currency_type").agg(*agg_exprs)
    return flows.withColumn(
        "leg_share", leg_count / F.sum(leg_count).over(Window.partitionBy("acct_id"))
    )


def amount_quantiles(legs: DataFrame) -> DataFrame:
    """Compute exact quantiles and the median absolute deviation (MAD) of each account's amounts."""
    return apply_by_group_size(
        legs.select("acct_id", "amount"),
        ["acct_id"],
        _quantiles_by_array,
        _quantiles_by_slices,
    )


def _quantiles_by_array(legs: DataFrame) -> DataFrame:
    deviations = F.sort_array(
        F.transform("amounts", lambda amount: F.abs(amount - F.col("median_amt")))
    )
    return (
        legs.groupBy("acct_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.sort_array(F.collect_list("amount")).alias("amounts"),
        )
        .withColumns(
            {name: array_quantile("amounts", q) for name, q in AMOUNT_QUANTILES.items()}
        )
        .withColumn("deviations", deviations)
        .select(
            "acct_id",
            "txn_count",
            *AMOUNT_QUANTILES,
            array_quantile("deviations", 0.5).alias("mad_amt"),
        )
    )


def _quantiles_by_slices(legs: DataFrame) -> DataFrame:
    keys, amount = ["acct_id"], F.col("amount")
    quantiles = Checkpointed(
        exact_quantiles(value_counts(legs, keys, amount), keys, **AMOUNT_QUANTILES)
    )
    with_median = lookup(
        legs, quantiles.rows.select(*keys, "median_amt"), keys, size=quantiles.count
    )
    mad = exact_quantiles(
        value_counts(with_median, keys, F.abs(amount - F.col("median_amt"))),
        keys,
        mad_amt=0.5,
    )
    return quantiles.rows.withColumnRenamed("group_rows", "txn_count").join(
        mad.drop("group_rows"), keys
    )


def payment_versus_history(transfers: DataFrame) -> DataFrame:
    """Compare each payment with the payer's strictly earlier payments in the same currency."""
    payments = filter_without_pushdown(
        transfers, "from_acct IS NOT NULL AND txn_ts IS NOT NULL AND amount > 0"
    ).selectExpr(
        "from_acct AS acct_id",
        "to_acct AS counterparty",
        "currency_type",
        "txn_ts",
        "amount",
    )
    history = running_totals_by_time(
        payments.withColumn("one", F.lit(1)),
        ["acct_id", "currency_type"],
        "txn_ts",
        prior_count=TotalSpec("one", "before"),
        prior_sum=TotalSpec("amount", "before"),
        prior_max=TotalSpec("amount", "before", "max"),
    )
    amount = F.col("amount")
    prior_avg = F.col("prior_sum") / F.col("prior_count")
    return history.select(
        *payments.columns,
        F.coalesce("prior_count", F.lit(0)).alias("prior_count"),
        prior_avg.alias("prior_avg"),
        "prior_max",
        (amount / (prior_avg + MEAN_EPSILON)).alias("amount_to_avg"),
        F.coalesce(amount > F.col("prior_max"), F.lit(False)).alias("is_new_high"),
    )


def pass_through_share(
    legs: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the share of each payer's outflow sent within ``max_wait_seconds`` of an inflow in the same currency."""
    txn_ts = F.col("txn_ts")
    eligible_legs = filter_without_pushdown(
        legs, "txn_ts IS NOT NULL AND amount > 0 AND is_self = 0"
    ).select(
        "acct_id",
        "currency_type",
        txn_ts,
        "amount",
        F.when(F.col("direction") == "in", txn_ts).alias("paid_in_at"),
    )
    is_pass_through = F.col("wait") <= max_wait_seconds
    return (
        running_totals_by_time(
            eligible_legs,
            ["acct_id", "currency_type"],
            "txn_ts",
            last_in=TotalSpec("paid_in_at", kind="max"),
        )
        .filter(F.col("paid_in_at").isNull())
        .withColumn("wait", seconds_between(F.col("last_in"), txn_ts))
        .groupBy("acct_id")
        .agg(
            F.count("*").alias("out_legs"),
            F.sum("amount").alias("out_amt"),
            F.count_if(is_pass_through).alias("quick_legs"),
            sum_if(is_pass_through, "amount").alias("quick_amt"),
            (sum_if(is_pass_through, "amount") / F.sum("amount")).alias("quick_share"),
            F.avg("wait").alias("avg_wait_seconds"),
        )
    )

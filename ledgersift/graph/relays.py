"""Relay chain detection: funds forwarded from account to account, almost in full and within a day per hop."""

from __future__ import annotations

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.times import BASE_DATE, SECONDS_PER_DAY, start_of_day
from ledgersift.graph import nearest_fit
from ledgersift.graph.components import label_components
from ledgersift.operators.joins import hot_key_condition, lookup, apply_bloom_filter
from ledgersift.operators.ledger import filter_valid_payments
from ledgersift.operators.ordered import with_group_rank
from ledgersift.operators.partitions import num_tasks_for_files, num_tasks_for_rows
from ledgersift.sources.scratch import CountedFrame, Staged

MIN_FORWARDED_SHARE = 0.875
MIN_CHAIN_LENGTH = 3

_PAYMENT_COLUMNS = ("from_acct", "to_acct", "currency_type", "txn_ts", "amount")
_SORT_COLUMNS = ("txn_ts", "from_acct", "to_acct", "amount", "currency_type")
_CELL_KEYS = ["acct_id", "currency_type", "period", "band"]
_MIN_BAND_WIDTH = 1e-9

cloudpickle.register_pickle_by_value(nearest_fit)


def relay_chains(
    transfers: DataFrame,
    least_share: float = MIN_FORWARDED_SHARE,
    within_seconds: int = SECONDS_PER_DAY,
    min_length: int = MIN_CHAIN_LENGTH,
) -> DataFrame:
    """Return the distinct payments in chains of at least ``min_length``, with step numbers and chain endpoints.

    A payment can follow another if it is sent by that payment's payee, in the same currency, at most
    ``within_seconds`` later, and for between ``least_share`` and 100% of the amount. Two payments are linked
    only if each is the other's nearest match in time, so chains never branch or merge. Length is unbounded.
    """
    # Range partitioning orders rows across partitions, so the generated IDs follow the payments' sort order.
    partitioned = (
        filter_valid_payments(transfers)
        .select(*_PAYMENT_COLUMNS)
        .repartitionByRange(num_tasks_for_files(transfers), *_SORT_COLUMNS[:3])
    )
    indexed = (
        partitioned.distinct()
        .sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn("node", F.monotonically_increasing_id())
    )
    with Staged(indexed) as payments, Staged(
        _match_mutual_nearest(payments, least_share, within_seconds)
    ) as edges:
        candidates = apply_bloom_filter(
            payments.rows,
            edges.rows.selectExpr("explode(array(src, dst)) AS node"),
            ["node"],
        )
        chain_payments = Staged(candidates.join(label_components(edges), "node"))

    chain_stats = chain_payments.rows.groupBy("label").agg(
        F.count("*").alias("chain_length"),
        F.min_by("from_acct", "node").alias("origin_acct"),
        F.min("txn_ts").alias("started_at"),
        F.max_by("to_acct", "node").alias("final_acct"),
    )
    enriched = lookup(
        chain_payments.rows,
        chain_stats.filter(F.col("chain_length") >= min_length),
        "label",
        "inner",
    )
    ranked = with_group_rank(enriched, ["label"], [F.col("node")])
    return ranked.selectExpr(
        *_PAYMENT_COLUMNS, "rank AS step_no", *chain_stats.columns[1:]
    )


def _match_mutual_nearest(
    payments: CountedFrame, least_share: float, within_seconds: int
) -> DataFrame:
    """Match receipts (``src``) to payments (``dst``) that are mutual nearest neighbours in time, across all cells."""
    within_micros = within_seconds * 1_000_000
    # Payments sort before receipts with the same timestamp, so a payment only matches strictly earlier receipts.
    is_cell_start = (
        F.row_number().over(
            Window.partitionBy(*_CELL_KEYS).orderBy("micros", "is_receipt", "node")
        )
        == 1
    )
    columns = (
        is_cell_start.alias("opens"),
        "node",
        "is_receipt",
        "micros",
        "amount",
        "is_own_band",
    )
    find_matches = partial(
        nearest_fit.proposals, least_share=least_share, within=within_micros
    )
    regular_matches, hot_matches = (
        cells.select(*columns).mapInArrow(
            find_matches, "node bigint, is_receipt boolean, partner bigint"
        )
        for cells in _assign_cells(payments, least_share, within_micros)
    )
    nearest = (
        regular_matches.union(hot_matches)
        .groupBy("node", "is_receipt")
        .agg(F.expr("if(is_receipt, min(partner), max(partner)) AS partner"))
    )
    candidate_pairs = nearest.selectExpr(
        "least(node, partner) AS src", "greatest(node, partner) AS dst"
    )
    return (
        candidate_pairs.groupBy("src", "dst").count().filter("count = 2").drop("count")
    )


def _assign_cells(
    payments: CountedFrame, least_share: float, within: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket receipts and payments so that every possible match shares a cell, avoiding a pairwise join.

    A cell is a time period and amount band for one account and currency. A payment falls in one cell, and a
    receipt's possible matches span at most two periods and two bands. Returns the rows of regular accounts,
    partitioned by account, and the rows of hot accounts, partitioned by cell.
    """
    period_micros = max(1, within)
    band_width = (
        abs(math.log(least_share)) + _MIN_BAND_WIDTH if least_share > 0 else math.inf
    )
    legs = payments.rows.select(
        F.expr("stack(2, from_acct, false, to_acct, true) AS (acct_id, is_receipt)"),
        *("currency_type", "node", "amount"),
        F.timestamp_diff("MICROSECOND", start_of_day(BASE_DATE), F.col("txn_ts")).alias(
            "micros"
        ),
    )
    is_receipt = F.col("is_receipt")
    amount = F.col("amount")
    min_amount = F.when(
        is_receipt, F.greatest(amount * min(1.0, least_share), F.lit(math.ulp(0)))
    ).otherwise(amount)
    lowest_band, own_band = (
        F.floor(F.ln(value) / band_width) for value in (min_amount, amount)
    )
    own_period = F.expr(f"(micros - pmod(micros, {period_micros})) div {period_micros}")

    def explode_cells(df: DataFrame) -> DataFrame:
        banded = df.select(
            "*", F.posexplode(F.sequence(own_band, lowest_band)).alias("below", "band")
        )
        periods = F.explode(F.sequence(own_period, own_period + is_receipt.cast("int")))
        return banded.withColumn("is_own_band", F.col("below") == 0).withColumn(
            "period", periods
        )

    is_hot = hot_key_condition(legs, ["acct_id"])
    num_partitions = num_tasks_for_rows(legs.sparkSession, 2 * payments.count)
    regular_cells = explode_cells(
        legs.filter(~is_hot).repartition(num_partitions, "acct_id")
    )
    return regular_cells, explode_cells(legs.filter(is_hot)).repartition(
        num_partitions, *_CELL_KEYS
    )

"""Trace funds from alerted accounts through subsequent transfers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.functions.times import BASE_DATE, event_timestamp, start_of_day
from ledgersift.graph.network import to_edges, add_reverse_edges, propagate_minimum
from ledgersift.operators.joins import (
    IterativeLookupJoin,
    lookup,
    apply_bloom_filter,
    union_all,
)
from ledgersift.operators.labels import reported_accounts, with_labels
from ledgersift.operators.ledger import filter_valid_payments, filter_without_pushdown
from ledgersift.operators.ordered import TotalSpec, running_totals, window_totals
from ledgersift.operators.partitions import split_hot_keys, num_tasks_for_files
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged, materialize

LOOKBACK_DAYS = 30

_ACCOUNT_KEYS = ["src", "currency_type"]
_HOPS_PER_MERGE = 16


def trace_forward(
    transfers: DataFrame, labels: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the earliest time at which funds from a source could have reached each account.

    Sources are the labeled accounts with an ``alert_day``, starting ``lookback_days`` before that day.
    A payment propagates funds only if its payer was reached at or before the payment time.
    """
    start_ts = start_of_day(BASE_DATE) + F.make_dt_interval(
        F.col("alert_day") - lookback_days
    )
    txn_ts = F.col("txn_ts")
    alerted = labels.filter(F.col("alert_day").isNotNull())
    sources = materialize(
        alerted.select(F.col("acct_id").alias("node"), start_ts.alias("value"))
    )
    with Staged(
        to_edges(filter_valid_payments(transfers)).select("src", "dst", txn_ts)
    ) as payments:
        reached = propagate_minimum(
            payments.rows,
            sources,
            F.when(txn_ts >= F.col("value"), txn_ts),
            least_offer=txn_ts,
        ).rows
    return reached.join(sources.toDF("node", "since"), "node", "left").select(
        F.col("node").alias("acct_id"),
        F.col("value").alias("reached_at"),
        F.col("since").isNotNull().alias("is_source"),
    )


def attribute_funds(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the funds from alerted accounts that were received and retained, per account and currency.

    Every payment from an alerted account to a non-alerted one is traced using FIFO allocation: an account
    spends its receipts in arrival order and covers any shortfall from its own funds. At equal timestamps,
    debits precede credits. A payment therefore carries only traced funds that its payer held at the time,
    and every hop moves strictly forward in time, so tracing terminates without a tolerance or iteration limit.
    Funds that return to an alerted account are not propagated further, since its payments are already traced.

    ``direct_amt`` is the amount received directly from alerted accounts, ``received_amt`` the amount received
    by any path, ``resting_amt`` the amount not forwarded, and ``hops`` the shortest path length. Amounts are
    exact to six decimal places, so the retained amounts of a currency sum to its total traced outflow.
    Amounts with more than 22 integer digits are treated as invalid.
    """
    with _prepare_payments(transfers, alerts) as payments, _build_fifo_allocations(
        payments.rows
    ) as allocations:
        first_hop = payments.rows.filter("src_alerted AND NOT dst_alerted")
        initial_ranges = first_hop.selectExpr(
            "payment", "amount - amount AS low", "amount AS high", "1 AS hops"
        )
        endpoints = payments.rows.select(
            "payment", "src", "dst", "currency_type", "src_alerted"
        )
        with _trace_payment_ranges(initial_ranges, allocations) as traced_amounts:
            traced = materialize(
                apply_bloom_filter(endpoints, traced_amounts.rows, ["payment"]).join(
                    traced_amounts.rows, "payment"
                )
            )

    is_received = F.col("is_reversed")
    amount = F.col("traced")
    account_totals = (
        add_reverse_edges(traced)
        .groupBy(F.col("src").alias("acct_id"), "currency_type")
        .agg(
            F.min(F.when(is_received, F.col("hops"))).alias("hops"),
            sum_if(is_received & F.col("src_alerted"), amount)
            .cast("double")
            .alias("direct_amt"),
            sum_if(is_received, amount).cast("double").alias("received_amt"),
            F.sum(F.when(is_received, amount).when(~F.col("src_alerted"), -amount))
            .cast("double")
            .alias("resting_amt"),
        )
    )
    return with_labels(account_totals.filter("hops IS NOT NULL"), alerts).drop(
        "alert_day"
    )


def _prepare_payments(transfers: DataFrame, alerts: DataFrame) -> CountedFrame:
    """Sum positive payments by timestamp, payer, payee and currency, and assign IDs in that order.

    Self-transfers and payments with no payee are dropped. An unparseable time defaults to noon.
    """
    txn_ts = F.coalesce("txn_ts", event_timestamp(F.col("txn_date"), F.lit("12:00:00")))
    valid_edges = filter_without_pushdown(
        to_edges(transfers), "dst IS NOT NULL AND is_self = 0 AND amount > 0"
    )
    payment_keys = ["txn_ts", "src", "dst", "currency_type"]
    payments = (
        valid_edges.withColumn("txn_ts", txn_ts)
        .repartitionByRange(num_tasks_for_files(transfers), *payment_keys)
        .groupBy(payment_keys)
        .agg(F.sum(F.col("amount").try_cast("decimal(28,6)")).alias("amount"))
        .filter("amount > 0 AND txn_ts IS NOT NULL")
        .sortWithinPartitions(payment_keys)
        .withColumn("payment", F.monotonically_increasing_id())
    )
    alerted = Checkpointed(reported_accounts(alerts).select("acct_id", F.lit(True)))
    with alerted:
        for endpoint in ("src", "dst"):
            alert_flags = alerted.rows.toDF(endpoint, f"{endpoint}_alerted")
            payments = lookup(
                payments,
                alert_flags,
                endpoint,
                size=alerted.count,
                skewed_like=to_edges(transfers),
            )
        return Staged(payments.fillna(False))


def _build_fifo_allocations(payments: DataFrame) -> CountedFrame:
    """Map ranges of each received ``payment`` to the ``next_payment`` they fund, with the offset as ``shift``.

    Each receipt is an interval on the account's cumulative received amount, as is the part of each
    outgoing payment that receipts fund. The intervals are intersected in a single sorted pass.
    """
    legs = (
        add_reverse_edges(payments)
        .filter("src IS NOT NULL AND NOT if(is_reversed, dst_alerted, src_alerted)")
        .select(*_ACCOUNT_KEYS, "payment", "amount", "txn_ts", "is_reversed")
    )
    regular_legs, hot_legs = split_hot_keys(legs, _ACCOUNT_KEYS)
    return Staged(
        _find_range_overlaps(regular_legs, _add_window_totals).union(
            _find_range_overlaps(hot_legs, running_totals)
        )
    )


def _add_window_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: TotalSpec
) -> DataFrame:
    return rows.withColumns(
        window_totals(totals, Window.partitionBy(*keys).orderBy(*order))
    )


def _find_range_overlaps(
    legs: DataFrame, add_totals: Callable[..., DataFrame]
) -> DataFrame:
    order = ["txn_ts", "is_reversed", "payment"]
    is_received = F.col("is_reversed")
    amount_cols = {
        "credit": F.when(is_received, F.col("amount")).otherwise(0),
        "debit": F.when(is_received, 0).otherwise(F.col("amount")),
    }
    cumulative = add_totals(
        legs.withColumns(amount_cols),
        _ACCOUNT_KEYS,
        order,
        received=TotalSpec("credit"),
        paid=TotalSpec("debit"),
    )
    shortfalls = add_totals(
        cumulative.withColumn("gap", F.expr("greatest(paid - received, 0)")),
        _ACCOUNT_KEYS,
        order,
        own_before=TotalSpec("gap", "before", "max"),
        own=TotalSpec("gap", "through", "max"),
    )
    intervals = shortfalls.selectExpr(
        *_ACCOUNT_KEYS,
        "payment",
        "is_reversed",
        "if(is_reversed, received, paid - coalesce(own_before, 0)) - amount AS start",
        "if(is_reversed, received, paid - own) AS end",
    ).filter("start < end")
    interval = F.struct("start", "end", "payment")
    latest_intervals = add_totals(
        intervals.withColumns(
            {
                "coming": F.when(is_received, interval),
                "going": F.when(~is_received, interval),
            }
        ),
        _ACCOUNT_KEYS,
        ["start", "is_reversed"],
        receipt=TotalSpec("coming", kind="max"),
        onward=TotalSpec("going", kind="max"),
    )
    # An overlap begins at the start of either interval. If the starts are equal, only the receipt row has both.
    return latest_intervals.filter(
        "start < receipt.end AND start < onward.end"
    ).selectExpr(
        "receipt.payment",
        "start - receipt.start AS lowest",
        "least(receipt.end, onward.end) - receipt.start AS highest",
        "onward.payment AS next_payment",
        "receipt.start - onward.start AS shift",
    )


def _trace_payment_ranges(
    initial_ranges: DataFrame, allocations: CountedFrame
) -> CountedFrame:
    """Propagate ranges until none remain, returning the ``traced`` amount and minimum ``hops`` per ``payment``."""
    frontiers = [Checkpointed(initial_ranges)]
    merged = []
    with IterativeLookupJoin(allocations.rows, ["payment"]) as allocation_lookup:
        while (frontier := frontiers[-1]).count:
            next_ranges = allocation_lookup.join(
                frontier.rows, frontier.count
            ).selectExpr(
                "next_payment AS payment",
                "greatest(low, lowest) + shift AS low",
                "least(high, highest) + shift AS high",
                "hops + 1 AS hops",
            )
            frontiers.append(Checkpointed(next_ranges.filter("low < high")))
            if len(frontiers) > _HOPS_PER_MERGE:
                merged, frontiers = [
                    *merged,
                    _merge_partial_results(frontiers[:-1]),
                ], frontiers[-1:]
    with _merge_partial_results(merged + frontiers) as ranges:
        totals = F.expr("sum(high - low) AS traced"), F.min("hops").alias("hops")
        return Staged(ranges.rows.groupBy("payment").agg(*totals))


def _merge_partial_results(parts: list[CountedFrame]) -> CountedFrame:
    merged = Staged(union_all([part.rows for part in parts]))
    for part in parts:
        part.discard()
    return merged

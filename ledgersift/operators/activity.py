"""Account activity over time: time-of-day profiles, rolling volumes, gaps and bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    night_flag,
    seconds_interval,
    seconds_between,
)
from ledgersift.operators.ledger import filter_without_pushdown
from ledgersift.operators.ordered import TotalSpec, apply_by_group_size, running_totals
from ledgersift.operators.partitions import split_hot_keys
from ledgersift.operators.quantiles import exact_quantiles
from ledgersift.sources.scratch import materialize

# Inclusive hour range of each part of the day, excluding night.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 21)}

TRAILING_DAYS = (1, 7, 30)
COUNTERPARTY_DAYS = 7
PEAK_WINDOW_SECONDS = {"peak_1h": SECONDS_PER_HOUR, "peak_24h": SECONDS_PER_DAY}


def active_period_profile(legs: DataFrame) -> DataFrame:
    """Compute each account's share of legs by part of the day, peak hour, and active hour and date counts."""
    hour = F.col("txn_hour")
    conditions = {
        name: hour.between(start, end) for name, (start, end) in DAY_PARTS.items()
    }
    conditions |= {"night": night_flag(hour) == 1, "no_hour": hour.isNull()}
    # Emit each leg twice, by hour (weight 1) and by date (weight 0), to aggregate both in a single scan.
    return (
        legs.selectExpr(
            "acct_id",
            "stack(2, txn_hour, NULL, 1, NULL, txn_date, 0) AS (txn_hour, txn_date, legs)",
        )
        .groupBy("acct_id", "txn_hour", "txn_date")
        .agg(F.sum("legs").alias("legs"))
        .groupBy("acct_id")
        .agg(
            *(
                (sum_if(cond, "legs") / F.sum("legs")).alias(f"{name}_ratio")
                for name, cond in conditions.items()
            ),
            # The composite sort key ranks hours by leg count and breaks ties by earliest hour.
            F.max_by(hour, F.col("legs") * 24 - hour).alias("peak_hour"),
            F.count(hour).alias("active_hours"),
            F.count("txn_date").alias("active_dates"),
        )
    )


def rolling_activity(legs: DataFrame) -> DataFrame:
    """Compute rolling leg counts, amounts and distinct counterparty counts per account and active day.

    The distinct count uses a running sum instead of collecting sets. Each day with a counterparty emits +1,
    offset by -1 on the next day with that counterparty or when the window expires, whichever comes first.
    Window partitions hold at most one row per calendar day. Except for hot keys, legs are shuffled only once.
    """
    regular_legs, hot_legs = split_hot_keys(legs, ["acct_id"])
    return _trailing_totals(regular_legs).union(_trailing_totals(hot_legs))


def _trailing_totals(legs: DataFrame) -> DataFrame:
    day = F.col("day")
    daily_by_counterparty = legs.groupBy(
        "acct_id", "counterparty", F.col("txn_date").cast("long").alias("day")
    ).agg(F.count("*").alias("legs"), F.sum("amount").alias("amt"))
    next_day = F.lead(day).over(
        Window.partitionBy("acct_id", "counterparty").orderBy(day)
    )
    deltas_expr = "stack(2, day, legs, amt, known, expiry, NULL, NULL, -known) AS (day, legs, amt, change)"
    daily = (
        daily_by_counterparty.withColumn(
            "expiry", F.least(day + COUNTERPARTY_DAYS, next_day)
        )
        .withColumn("known", F.col("counterparty").isNotNull().cast("int"))
        .selectExpr("acct_id", deltas_expr)
        .groupBy("acct_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("legs", "amt", "change")))
    )

    window = Window.partitionBy("acct_id").orderBy(day)
    counterparties_col = f"counterparties_{COUNTERPARTY_DAYS}d"
    active_days = daily.withColumn(
        counterparties_col, F.sum("change").over(window)
    ).filter(F.col("legs").isNotNull())
    rolling_sums = [
        F.sum(name).over(window.rangeBetween(1 - days, 0)).alias(f"{name}_{days}d")
        for name in ("legs", "amt")
        for days in TRAILING_DAYS
    ]
    return active_days.select(
        "acct_id", day.cast("int").alias("txn_date"), *rolling_sums, counterparties_col
    )


def gaps_and_bursts(legs: DataFrame) -> DataFrame:
    """Compute each account's min, median and max gap between legs, and its peak 1-hour and 24-hour leg counts."""
    timestamped = filter_without_pushdown(legs, "txn_ts IS NOT NULL").select(
        "acct_id", "txn_ts"
    )
    return apply_by_group_size(
        timestamped, ["acct_id"], _gaps_and_bursts_by_window, _gaps_and_bursts_by_slices
    )


def _gaps_and_bursts_by_window(legs: DataFrame) -> DataFrame:
    """Compute gaps and bursts with window functions.

    Each rolling count is the running count minus the count of expired legs; a sliding frame would be quadratic.
    """
    window_sql = "PARTITION BY acct_id ORDER BY txn_ts"
    expired_count_sql = "count(*) OVER ({} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{}' SECOND PRECEDING)"
    rolling_counts = {
        name: F.expr(
            f"row_number() OVER ({window_sql}) - {expired_count_sql.format(window_sql, seconds)}"
        )
        for name, seconds in PEAK_WINDOW_SECONDS.items()
    }
    gap = seconds_between(F.expr(f"lag(txn_ts) OVER ({window_sql})"), F.col("txn_ts"))
    return (
        legs.withColumns({"gap": gap, **rolling_counts})
        .groupBy("acct_id")
        .agg(
            F.count("*").alias("timed_legs"),
            F.min("gap").alias("min_gap_seconds"),
            F.median("gap").alias("median_gap_seconds"),
            F.max("gap").alias("max_gap_seconds"),
            *_max_aggregates(*PEAK_WINDOW_SECONDS),
        )
    )


def _gaps_and_bursts_by_slices(legs: DataFrame) -> DataFrame:
    timeline = _build_timeline(
        legs.groupBy("acct_id", "txn_ts").agg(F.count("*").alias("legs"))
    )

    # Each distinct timestamp contributes one gap from the previous timestamp, plus a zero gap for each
    # additional leg. An account's first timestamp has a null gap, so the weights sum to the leg count.
    gap_counts = materialize(
        timeline.withColumn("gap", seconds_between(F.col("previous"), F.col("at")))
        .selectExpr(
            "acct_id",
            *PEAK_WINDOW_SECONDS,
            "stack(2, gap, 1L, 0D, legs - 1) AS (value, weight)",
        )
        .filter(F.col("weight") > 0)
        .groupBy("acct_id", "value")
        .agg(F.sum("weight").alias("weight"), *_max_aggregates(*PEAK_WINDOW_SECONDS))
    )
    account_stats = gap_counts.groupBy("acct_id").agg(
        F.sum("weight").alias("timed_legs"),
        F.min("value").alias("min_gap_seconds"),
        F.max("value").alias("max_gap_seconds"),
        *_max_aggregates(*PEAK_WINDOW_SECONDS),
    )
    non_null_gaps = gap_counts.filter(F.col("value").isNotNull()).select(
        "acct_id", "value", "weight"
    )
    medians = exact_quantiles(non_null_gaps, ["acct_id"], median_gap_seconds=0.5)
    return account_stats.join(medians, "acct_id", "left").select(
        "acct_id",
        "timed_legs",
        "min_gap_seconds",
        "median_gap_seconds",
        "max_gap_seconds",
        *PEAK_WINDOW_SECONDS,
    )


def _max_aggregates(*names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in names]


def _build_timeline(timestamp_counts: DataFrame) -> DataFrame:
    """For each timestamp, compute the ``previous`` timestamp and the leg count of each trailing window.

    Uses a sweep line: legs enter every window at their timestamp and exit after the window's duration, so
    a running sum gives the count inside. At equal timestamps, exit events sort before entry events.
    """
    leg_count, txn_ts = F.col("legs"), F.col("txn_ts")

    def build_event(
        event_ts: Column, sort_order: int, deltas: dict[str, Column]
    ) -> Column:
        delta_cols = (
            deltas.get(name, leg_count * 0).alias(f"{name}_change")
            for name in PEAK_WINDOW_SECONDS
        )
        return F.struct(
            event_ts.alias("at"), F.lit(sort_order).alias("step"), *delta_cols
        )

    entry_event = build_event(txn_ts, 0, dict.fromkeys(PEAK_WINDOW_SECONDS, leg_count))
    exit_events = [
        build_event(txn_ts + seconds_interval(seconds), -seconds, {name: -leg_count})
        for name, seconds in PEAK_WINDOW_SECONDS.items()
    ]
    is_entry = F.col("step") == 0
    events = timestamp_counts.select(
        "acct_id", "legs", F.inline(F.array(entry_event, *exit_events))
    )
    return running_totals(
        events.withColumn("entered_at", F.when(is_entry, F.col("at"))),
        ["acct_id"],
        ["at", "step"],
        previous=TotalSpec("entered_at", "before", "max"),
        **{name: TotalSpec(f"{name}_change") for name in PEAK_WINDOW_SECONDS},
    ).filter(is_entry)

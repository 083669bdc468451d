"""Data quality reports on the issues that cleaning handles silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import (
    UNKNOWN_CODE,
    clean_key,
    folded_key,
    parse_number,
)
from ledgersift.functions.numeric import sum_if, total
from ledgersift.operators.ledger import clean_transfers
from ledgersift.operators.partitions import num_tasks_for_files
from ledgersift.sources.inputs import TRANSFER_DEDUP_COLUMNS


def count_transfer_issues(raw: DataFrame) -> DataFrame:
    """Count missing keys, invalid amounts or times, unknown channels, late rows and duplicates per load day."""
    lag_days = F.col("load_day").cast("long") - F.col("txn_date")
    issue_counts = (
        clean_transfers(raw, keep=["txn_amt"])
        .groupBy("load_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("from_acct").isNull() | F.col("to_acct").isNull()).alias(
                "missing_key_rows"
            ),
            F.count_if(parse_number(F.col("txn_amt")).isNull()).alias(
                "bad_amount_rows"
            ),
            F.count_if(F.col("amount") < 0).alias("negative_amount_rows"),
            F.count_if(F.col("txn_ts").isNull()).alias("no_time_rows"),
            F.count_if(F.col("txn_hour").isNull()).alias("no_hour_rows"),
            F.count_if(F.col("channel_type") == UNKNOWN_CODE).alias(
                "unknown_channel_rows"
            ),
            F.count_if(lag_days > 0).alias("late_rows"),
            F.max(lag_days).try_cast("int").alias("max_lag_days"),
        )
    )
    # Each distinct transfer counts once, on its earliest load day. All other occurrences are duplicates.
    # Repartition first: nearly all rows are distinct, so map-side aggregation would only waste task memory.
    unique_counts = (
        raw.repartition(num_tasks_for_files(raw), *TRANSFER_DEDUP_COLUMNS)
        .groupBy(*TRANSFER_DEDUP_COLUMNS)
        .agg(F.min("load_day").alias("load_day"))
        .groupBy("load_day")
        .agg(F.count("*").alias("originals"))
    )
    duplicates = F.col("row_count") - F.coalesce("originals", F.lit(0))
    return (
        issue_counts.join(unique_counts, "load_day", "left")
        .withColumn("repeated_rows", duplicates)
        .drop("originals")
    )


def key_spelling_conflicts(
    raw_transfers: DataFrame, alerts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find account keys with variants that differ in padding or case, and count their occurrences per source."""
    keys_by_source = {
        "transfer": raw_transfers.select(
            F.explode(F.array("from_acct", "to_acct")).alias("acct")
        ),
        "alert": alerts.select("acct"),
        "roster": roster.select("acct"),
    }
    transfer_df, alert_df, roster_df = (
        df.withColumn("source", F.lit(source)) for source, df in keys_by_source.items()
    )
    source_counts = {
        f"{source}_uses": F.count_if(F.col("source") == source)
        for source in keys_by_source
    }
    return (
        transfer_df.union(alert_df)
        .union(roster_df)
        .groupBy("acct")
        .agg(*(count.alias(name) for name, count in source_counts.items()))
        .withColumn("cleaned", clean_key(F.col("acct")))
        .groupBy(F.lower("cleaned").alias("folded_key"))
        .agg(
            F.count("cleaned").alias("spellings"),
            F.count_distinct("cleaned").alias("case_variants"),
            *(F.sum(name).alias(name) for name in source_counts),
        )
        .filter(F.col("spellings") > 1)
    )


def count_submission_issues(submission: DataFrame) -> DataFrame:
    """Return one row counting the null keys, invalid labels and duplicate accounts in an ``acct, label`` table."""
    label = F.col("label")
    per_key = submission.groupBy(folded_key(F.col("acct")).alias("key")).agg(
        F.count("*").alias("rows"),
        F.count_if(label == 0).alias("zeros"),
        F.count_if(label == 1).alias("ones"),
    )
    has_key = F.col("key").isNotNull()
    row_count = F.col("rows")
    invalid_labels = row_count - F.col("zeros") - F.col("ones")
    issue_counts = per_key.agg(
        total(row_count).alias("row_count"),
        sum_if(~has_key, row_count).alias("null_key_rows"),
        total(invalid_labels).alias("bad_label_rows"),
        (sum_if(~has_key, row_count) + sum_if(has_key, invalid_labels)).alias(
            "bad_rows"
        ),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.count_if(has_key & (F.col("zeros") > 0) & (F.col("ones") > 0)).alias(
            "conflicting_keys"
        ),
    )
    return issue_counts.withColumn("is_valid", F.col("bad_rows") == 0)

"""Training labels from the list of reported accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import clean_key
from ledgersift.functions.numeric import safe_divide, sum_if, total

LABEL_COLUMN = "alert_flag"


def clean_alert_keys(alerts: DataFrame) -> DataFrame:
    """Replace ``acct`` with the cleaned key ``acct_id`` and drop alerts where it is null."""
    cleaned = alerts.withColumn("acct_id", clean_key(F.col("acct"))).drop("acct")
    return cleaned.filter(F.col("acct_id").isNotNull())


def reported_accounts(alerts: DataFrame) -> DataFrame:
    """Return one row per reported account, with ``alert_flag`` 1 and its earliest non-null alert date."""
    first_alerts = (
        clean_alert_keys(alerts)
        .groupBy("acct_id")
        .agg(F.min("event_date").alias("alert_day"))
    )
    return first_alerts.select("acct_id", F.lit(1).alias(LABEL_COLUMN), "alert_day")


def with_labels(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``alert_flag`` and ``alert_day`` to a table with one row per account."""
    return accounts.join(reported_accounts(alerts), "acct_id", "left").fillna(
        {LABEL_COLUMN: 0}
    )


def class_counts(labelled: DataFrame) -> dict[int, int]:
    """Count the normal (0) and alerted (1) rows."""
    normal, alerted = labelled.agg(
        F.count_if(F.col(LABEL_COLUMN) == 0), F.count_if(F.col(LABEL_COLUMN) == 1)
    ).first()
    return {0: normal, 1: alerted}


def class_balance(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with alert-to-account match counts, class counts and the size of a balanced training set."""
    alert_counts = alerts.groupBy(clean_key(F.col("acct")).alias("acct_id")).agg(
        F.count("*").alias("reports")
    )
    joined = accounts.select("acct_id", F.lit(True).alias("known")).join(
        alert_counts, "acct_id", "full"
    )
    has_key = F.col("acct_id").isNotNull()
    is_account = F.col("known").isNotNull()
    is_reported = has_key & F.col("reports").isNotNull()
    counts = joined.agg(
        total("reports").alias("alert_rows"),
        sum_if(~has_key, "reports").alias("null_key_rows"),
        F.count_if(is_reported).alias("alert_keys"),
        F.count_if(is_reported & ~is_account).alias("unmatched_keys"),
        F.count_if(is_account).alias("accounts"),
        F.count_if(is_account & is_reported).alias("positives"),
        F.count_if(is_account & ~is_reported).alias("negatives"),
    )
    return counts.select(
        "*",
        safe_divide(F.col("positives"), F.col("accounts")).alias("positive_share"),
        (F.col("positives") + F.least("positives", "negatives")).alias("trainset_rows"),
    )

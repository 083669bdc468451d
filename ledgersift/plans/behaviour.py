"""Account behaviour queries: the standard features, and detailed profiles for investigators and new models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import stages
from ledgersift.operators import activity, amounts, balances, counterparties, history
from ledgersift.plans.dataset import Dataset, resolve_output_path


def build_account_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the 17 behavioural features of every account, used for training and scoring."""
    return stages.build_features(
        spark,
        Dataset(spark, data_dir).path("transfers"),
        resolve_output_path(spark, output),
    )


def features_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features from each account's activity before its first alert, to avoid target leakage."""
    dataset = Dataset(spark, data_dir)
    return history.features_before_alert(dataset.legs, dataset.table("alerts"))


def account_balance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's balance by rolling its opening balance forward through all transfers."""
    dataset = Dataset(spark, data_dir)
    return balances.balance_profile(
        dataset.transfers, dataset.table("opening_balances")
    )


def active_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's activity by time of day and number of active dates."""
    return activity.active_period_profile(Dataset(spark, data_dir).legs)


def rolling_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling 1-, 7- and 30-day volume for every day it is active."""
    return activity.rolling_activity(Dataset(spark, data_dir).legs)


def account_gaps_and_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's inactivity gaps and its peak hour and day, to detect dormancy followed by bursts."""
    return activity.gaps_and_bursts(Dataset(spark, data_dir).legs)


def account_flows_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's inflows and outflows per currency, which the standard features sum together."""
    return amounts.flows_by_currency(Dataset(spark, data_dir).legs)


def account_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exact amount quantiles, which are robust to outliers."""
    return amounts.amount_quantiles(Dataset(spark, data_dir).legs)


def payment_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every payment with its payer's earlier payments, to identify anomalous transfers."""
    return amounts.payment_versus_history(Dataset(spark, data_dir).transfers)


def pass_through_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much money leaves each account within an hour of an incoming transfer."""
    return amounts.pass_through_share(Dataset(spark, data_dir).legs)


def counterparty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's counterparties, and measure its concentration on the most frequent one."""
    return counterparties.counterparty_diversity(Dataset(spark, data_dir).legs)


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's three most frequent counterparties, with the amounts sent and received."""
    return counterparties.top_counterparties(Dataset(spark, data_dir).legs)


def daily_fan_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's payers and payees per day, and how many of them are new counterparties."""
    return counterparties.daily_fan_in_out(Dataset(spark, data_dir).legs)

"""Queries on the transfer graph: components, communities, cycles and exposure to alerted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.graph import (
    communities,
    components,
    cycles,
    funds,
    proximity,
    relays,
    similarity,
)
from ledgersift.graph.network import AccountGraph
from ledgersift.graph.ring_growth import track_ring_growth
from ledgersift.jobs.snapshots import snapshot_days
from ledgersift.operators.counterparties import compute_alert_exposure
from ledgersift.operators.labels import LABEL_COLUMN, reported_accounts, with_labels
from ledgersift.operators.ledger import list_delivery_days
from ledgersift.plans.dataset import Dataset


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph, which reveal isolated groups of accounts."""
    return components.connected_components(
        AccountGraph.of(Dataset(spark, data_dir).transfers)
    )


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other."""
    return communities.find_communities(
        AccountGraph.of(Dataset(spark, data_dir).transfers)
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, in which funds can flow in a cycle of any length."""
    return components.circular_groups(
        AccountGraph.of(Dataset(spark, data_dir).transfers)
    )


def short_transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfer cycles of length two or three through each account."""
    return cycles.short_cycles(AccountGraph.of(Dataset(spark, data_dir).transfers))


def similar_counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that share at least half of their counterparties, a sign of common control."""
    return similarity.similar_pairs(AccountGraph.of(Dataset(spark, data_dir).transfers))


def alerted_neighbour_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's direct exposure to alerted accounts."""
    data = Dataset(spark, data_dir)
    alerts_df = data.table("alerts")
    exposure_df = compute_alert_exposure(data.legs, reported_accounts(alerts_df))
    return with_labels(exposure_df, alerts_df).select(
        "acct_id", LABEL_COLUMN, *exposure_df.columns[1:]
    )


def alerted_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerted accounts that pay each other into rings, with each ring's internal and external flows."""
    data = Dataset(spark, data_dir)
    return components.find_alerted_rings(data.transfers, data.table("alerts"))


def alerted_ring_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rings of alerted accounts are new, have grown or have merged on each snapshot day."""
    data = Dataset(spark, data_dir)
    return track_ring_growth(
        data.transfers,
        data.table("alerts"),
        snapshot_days(list_delivery_days(data.table("transfers"))),
    )


def relay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of transfers that forward nearly the full amount at each hop, regardless of alert status."""
    return relays.relay_chains(Dataset(spark, data_dir).transfers)


def hops_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest alerted account and the distance to it in hops."""
    data = Dataset(spark, data_dir)
    return proximity.hops_to_alert(
        AccountGraph.of(data.transfers), data.table("alerts")
    )


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from alerted accounts along transfers to rank the likely recipients of their funds."""
    data = Dataset(spark, data_dir)
    return proximity.propagate_risk(
        AccountGraph.of(data.transfers), data.table("alerts")
    )


def trace_funds_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest time at which funds from an alerted account could have reached each account."""
    data = Dataset(spark, data_dir)
    return funds.trace_forward(data.transfers, data.labels)


def attribute_alerted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the funds currently held that originated from alerted accounts, per account and currency."""
    data = Dataset(spark, data_dir)
    return funds.attribute_funds(data.transfers, data.table("alerts"))

"""Track how rings (connected components of alerted accounts) change between snapshot days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.graph.components import label_components
from ledgersift.graph.network import to_edges, join_node_attributes
from ledgersift.operators.labels import clean_alert_keys
from ledgersift.sources.scratch import Staged, materialize


def track_ring_growth(
    transfers: DataFrame, alerts: DataFrame, snapshot_days: Sequence[int]
) -> DataFrame:
    """Return each ring's predecessors, added accounts and ``status`` as of each of the ascending snapshot days.

    Each snapshot includes only data loaded by that day. Transfers are scanned once, and the rings of all snapshots
    are computed together. Rings never shrink or split, so a ring's successor is whichever ring contains any of
    its accounts in the next snapshot.
    """
    days = F.lit(list(snapshot_days)).cast("array<int>")
    first_alerts = (
        clean_alert_keys(alerts)
        .groupBy(F.col("acct_id").alias("node"))
        .agg(F.min("load_day").alias("known"))
    )
    with Staged(first_alerts) as alerted_nodes:
        snapshot_edges = (
            join_node_attributes(
                to_edges(transfers)
                .select("src", "dst", "load_day")
                .filter("src != dst"),
                alerted_nodes,
            )
            .groupBy("src", "dst")
            .agg(F.min(F.greatest("load_day", "src_known", "dst_known")).alias("since"))
            .withColumn(
                "snapshot_day",
                F.explode(F.filter(days, lambda day: day >= F.col("since"))),
            )
        )
        endpoints = (
            F.struct("snapshot_day", F.col(side).alias("acct_id")).alias(side)
            for side in ("src", "dst")
        )
        with Staged(snapshot_edges.select(*endpoints)) as edges:
            members = materialize(label_components(edges).select("node.*", "label"))

    rings = members.groupBy("snapshot_day", "label").agg(
        F.min("acct_id").alias("ring_id"), F.count("*").alias("accounts")
    )
    next_day = F.array_min(F.filter(days, lambda day: day > F.col("snapshot_day")))
    predecessors = (
        rings.select(
            next_day.alias("snapshot_day"),
            F.col("ring_id").alias("acct_id"),
            "accounts",
        )
        .join(members, ["snapshot_day", "acct_id"])
        .groupBy("label")
        .agg(
            F.count("*").alias("previous_rings"),
            F.min(F.struct(-F.col("accounts"), "acct_id"))["acct_id"].alias(
                "previous_ring_id"
            ),
            F.sum("accounts").alias("previous_accounts"),
        )
    )
    num_previous = F.col("previous_rings")
    num_added = F.col("accounts") - F.col("previous_accounts")
    status = (
        F.when(num_previous == 0, "new")
        .when(num_previous > 1, "merged")
        .when(num_added > 0, "grown")
        .otherwise("unchanged")
    )
    return (
        rings.join(predecessors, "label", "left")
        .fillna(0)
        .withColumns({"added_accounts": num_added, "status": status})
        .drop("label", "previous_accounts")
    )

"""Weakly and strongly connected components of the account graph."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.graph.network import (
    AccountGraph,
    to_edges,
    join_node_attributes,
    add_reverse_edges,
    assign_group_ids,
    propagate_minimum,
)
from ledgersift.operators.joins import lookup, union_all
from ledgersift.operators.labels import reported_accounts
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged, materialize

_TRIM_REPEAT_RATIO = 0.9


def _lot(node: str, step: int) -> Column:
    """Hash nodes into a new pseudorandom order for each step. Distinct numeric node IDs never collide."""
    return F.xxhash64(F.lit(step), node)


def label_components(edges: CountedFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``label`` that identifies its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node is relabeled to the node with
    the lowest hash among itself and its neighbors, and the resulting self-loops are dropped. The graph shrinks
    by a constant factor per step, so even a long chain converges in a logarithmic number of steps.
    """
    mappings: list[CountedFrame] = []
    while edges.count or not mappings:
        step = len(mappings)
        min_hash_node = F.when(
            _lot("src", step) < _lot("dst", step), F.col("src")
        ).otherwise(F.col("dst"))
        candidates = edges.rows.withColumn("label", min_hash_node).selectExpr(
            "explode(array(src, dst)) AS node", "label"
        )
        mapping = Checkpointed(
            candidates.groupBy("node").agg(
                F.min_by("label", _lot("label", step)).alias("label")
            )
        )
        mappings.append(mapping)
        # The caller owns the input edges, so do not discard them in the first step.
        with edges if step else nullcontext():
            edges = Staged(
                join_node_attributes(edges.rows, mapping)
                .filter("src_label != dst_label")
                .selectExpr(
                    "least(src_label, dst_label) AS src",
                    "greatest(src_label, dst_label) AS dst",
                )
                .distinct()
            )
    edges.discard()

    # Compose the mappings in reverse order so that all joins except the last stay small.
    last_mapping = mappings.pop()
    labels = last_mapping.rows
    size = last_mapping.count
    for mapping in reversed(mappings):
        joined = lookup(mapping.rows, labels.toDF("label", "final"), "label", size=size)
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
        size = mapping.count
    return labels


def connected_components(network: AccountGraph) -> DataFrame:
    """Return each account's weakly connected component. Isolated accounts form singleton components."""
    labeled = network.nodes.rows.join(label_components(network.links), "node", "left")
    return assign_group_ids(
        labeled.withColumn("label", F.coalesce("label", "node")), "component"
    )


def circular_groups(network: AccountGraph) -> DataFrame:
    """Return the accounts in strongly connected components of two or more nodes.

    The minimum node hash is propagated both forward and backward. A node whose two minima are equal
    is in the same component as the node with that hash, and is resolved. An edge whose endpoints differ
    in either minimum cannot be on a cycle and is dropped. The remaining graph is processed with new hashes.
    """
    resolved: list[DataFrame] = []
    edges = _trim_sources_and_sinks(network.links)
    while edges.count or not resolved:
        with edges, _propagate_min_hashes(edges.rows, step=len(resolved)) as min_hashes:
            label = F.concat_ws(":", F.lit(len(resolved)), "upstream").alias("label")
            resolved.append(
                materialize(
                    min_hashes.rows.filter("upstream = downstream").select(
                        "node", label
                    )
                )
            )
            unresolved_edges = join_node_attributes(edges.rows, min_hashes).filter(
                "src_upstream = dst_upstream AND src_downstream = dst_downstream AND src_upstream != src_downstream"
            )
            with Staged(unresolved_edges.select("src", "dst")) as remaining:
                edges = _trim_sources_and_sinks(remaining)
    edges.discard()

    members = union_all(resolved).join(network.nodes.rows, "node")
    return assign_group_ids(members, "group").filter(F.col("group_size") > 1)


def _trim_sources_and_sinks(edges: CountedFrame) -> CountedFrame:
    """Drop the edges of source and sink nodes, repeating while each pass shrinks the graph substantially."""
    edges_by_node = add_reverse_edges(edges.rows).groupBy(F.col("src").alias("node"))
    internal_nodes = (
        edges_by_node.agg((F.min("is_reversed") != F.max("is_reversed")).alias("both"))
        .filter("both")
        .drop("both")
    )
    with Checkpointed(internal_nodes) as nodes:
        trimmed = Staged(join_node_attributes(edges.rows, nodes).select("src", "dst"))
    if 0 < trimmed.count < _TRIM_REPEAT_RATIO * edges.count:
        with trimmed:
            return _trim_sources_and_sinks(trimmed)
    return trimmed


def _propagate_min_hashes(edges: DataFrame, step: int) -> CountedFrame:
    """Compute the minimum hash ``upstream`` and ``downstream`` of each node, propagating both ways at once."""
    bidirectional_edges = add_reverse_edges(edges)
    nodes = (
        bidirectional_edges.selectExpr("src AS node")
        .distinct()
        .withColumn("value", _lot("node", step))
    )
    initial_values = nodes.selectExpr("*", "explode(array(false, true)) AS is_reversed")
    upstream, downstream = (
        F.min(F.when(F.col("is_reversed") == reverse, F.col("value")))
        for reverse in (False, True)
    )
    with propagate_minimum(
        bidirectional_edges, initial_values, F.col("value"), layer=["is_reversed"]
    ) as min_hashes:
        return Staged(
            min_hashes.rows.groupBy("node").agg(
                upstream.alias("upstream"), downstream.alias("downstream")
            )
        )


def find_alerted_rings(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find connected components of alerted accounts, with their internal, inbound and outbound amounts."""
    alerted = Checkpointed(
        reported_accounts(alerts).select(F.col("acct_id").alias("node"), "alert_day")
    )
    bidirectional_edges = add_reverse_edges(
        to_edges(transfers).select("src", "dst", "amount")
    )
    flows = materialize(
        lookup(
            bidirectional_edges,
            alerted.rows.selectExpr("node AS src"),
            "src",
            "left_semi",
            size=alerted.count,
        )
        .groupBy("src", "dst", "is_reversed")
        .agg(F.sum("amount").alias("amount"))
    )
    alerted_edges = join_node_attributes(
        flows.filter("src != dst AND NOT is_reversed"), alerted
    ).select("src", "dst")
    members = Checkpointed(
        label_components(Checkpointed(alerted_edges)).join(alerted.rows, "node")
    )

    labels = members.rows.select("node", "label")
    member_flows = lookup(
        flows, labels.toDF("src", "label"), "src", "inner", size=members.count
    )
    labeled_flows = lookup(
        member_flows,
        labels.toDF("dst", "other"),
        "dst",
        size=members.count,
        skewed_like=flows,
    )
    is_internal = F.col("other").isNotNull()
    is_received = F.col("is_reversed")
    ring_amounts = labeled_flows.groupBy("label").agg(
        sum_if(is_internal & ~is_received, "amount").alias("internal_amt"),
        sum_if(~is_internal & is_received, "amount").alias("in_amt"),
        sum_if(~is_internal & ~is_received, "amount").alias("out_amt"),
    )
    rings = members.rows.groupBy("label").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("accounts"),
        F.min("alert_day").alias("first_alert_day"),
    )
    return rings.join(ring_amounts, "label").drop("label")

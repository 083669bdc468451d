"""Graph proximity to alerted accounts: hop distance and personalised PageRank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import total
from ledgersift.graph.network import AccountGraph, add_reverse_edges
from ledgersift.operators.joins import IterativeLookupJoin, lookup, union_all
from ledgersift.operators.labels import LABEL_COLUMN, reported_accounts, with_labels
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged, materialize

DAMPING = 0.85
PROPAGATION_STEPS = 20

_PRUNE_REMAINING_RATIO = 0.1


def hops_to_alert(network: AccountGraph, alerts: DataFrame) -> DataFrame:
    """Return each account's nearest alerted account and its distance in hops. Ties go to the smallest ``acct_id``.

    Runs a multi-source breadth-first search from all alerted accounts until the frontier is empty.
    Most accounts are visited within a few iterations. Whenever few remain, edges into visited accounts
    are pruned, so that traversing a long path does not rescan the whole graph.
    """
    edges = add_reverse_edges(network.links.rows).select("src", "dst")
    sources = network.nodes.rows.join(reported_accounts(alerts), "acct_id", "left_semi")
    levels = [Checkpointed(sources.selectExpr("node", "node AS source", "0 AS hops"))]
    num_visited = levels[0].count
    while True:
        prune_threshold = (
            network.nodes.count
            - (network.nodes.count - num_visited) * _PRUNE_REMAINING_RATIO
        )
        with IterativeLookupJoin(edges, ["src"]) as out_edges:
            while levels[-1].count and num_visited <= prune_threshold:
                levels.append(_expand_frontier(out_edges, levels))
                num_visited += levels[-1].count
        visited = union_all([level.rows for level in levels])
        if not levels[-1].count:
            break
        edges = materialize(
            lookup(
                edges,
                visited.selectExpr("node AS dst"),
                "dst",
                "left_anti",
                size=num_visited,
            )
        )

    distances = lookup(
        visited,
        network.nodes.rows.toDF("nearest_alert", "source"),
        "source",
        size=network.nodes.count,
    )
    return network.nodes.rows.join(distances, "node", "left").select(
        "acct_id", "hops", "nearest_alert"
    )


def _expand_frontier(
    out_edges: IterativeLookupJoin, levels: Sequence[CountedFrame]
) -> CountedFrame:
    """Return the next BFS level. Edges are undirected, so any visited neighbour is in the last two levels."""
    frontier_edges = out_edges.join(
        levels[-1].rows.withColumnRenamed("node", "src"), levels[-1].count
    )
    candidates = frontier_edges.selectExpr(
        "dst AS node", "source", "hops + 1 AS hops", "true AS is_new"
    )
    visited = [level.rows.selectExpr("*", "false AS is_new") for level in levels[-2:]]
    min_aggs = (
        F.expr(f"min({name}) AS {name}") for name in ("source", "hops", "is_new")
    )
    return Checkpointed(
        union_all([candidates, *visited])
        .groupBy("node")
        .agg(*min_aggs)
        .filter("is_new")
        .drop("is_new")
    )


def propagate_risk(
    network: AccountGraph,
    alerts: DataFrame,
    damping: float = DAMPING,
    steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Compute personalised PageRank seeded from the alerted accounts, weighting edges by transfer count.

    Risk that reaches a dangling node (one with no outgoing edges) is redistributed to the alerted accounts,
    so the scores always sum to 1.
    """
    edges = network.links.rows
    out_weights = edges.groupBy("src").agg(F.sum("transfers").alias("sent"))
    weighted_edges = lookup(
        edges, out_weights, "src", "inner", size=network.nodes.count
    )
    nodes = Checkpointed(
        with_labels(network.nodes.rows, alerts), alerted=F.sum(LABEL_COLUMN)
    )
    seed_weight = F.col(LABEL_COLUMN) / (nodes.metrics["alerted"] or 1)
    inflow = F.col("inflow")
    seeds = Checkpointed(
        nodes.rows.filter(F.col(LABEL_COLUMN) == 1).select(
            "node", seed_weight.alias("seed")
        )
    )

    # Only risk sent along edges is shuffled and checkpointed. The remaining mass restarts at the alerted accounts.
    state = Checkpointed(seeds.rows.selectExpr("node", "0D AS inflow"))
    restart_mass = 1.0
    with seeds, Staged(weighted_edges) as staged_edges, IterativeLookupJoin(
        staged_edges.rows, ["src"]
    ) as out_edges:
        for _ in range(steps):
            restart_risks = seeds.rows.select("node", restart_mass * F.col("seed"))
            risks = state.rows.select("node", damping * inflow).union(restart_risks)
            flows = out_edges.join(risks.toDF("src", "risk"), state.count + seeds.count)
            inflows = flows.groupBy(F.col("dst").alias("node")).agg(
                F.expr("sum(risk / sent * transfers) AS inflow")
            )
            with state:
                state = Checkpointed(inflows, moved=total("inflow"))
            restart_mass = max(0.0, 1 - damping * state.metrics["moved"])
    risk = restart_mass * seed_weight + damping * F.coalesce(inflow, F.lit(0.0))
    return nodes.rows.join(state.rows, "node", "left").select(
        "acct_id", LABEL_COLUMN, risk.alias("risk")
    )

"""Detection of directed cycles of length two and three in the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import total
from ledgersift.graph.network import (
    AccountGraph,
    join_node_attributes,
    add_reverse_edges,
)
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import Checkpointed, Staged


def short_cycles(network: AccountGraph) -> DataFrame:
    """Count the directed 2-cycles and 3-cycles through each account, omitting accounts with none.

    Nodes are ranked by degree, and each adjacency list holds only higher-ranked neighbors. This bounds
    the list length by the square root of twice the edge count and leaves hubs with nearly empty lists.
    Each 3-cycle is found once, at the edge opposite its highest-ranked node, by intersecting two
    adjacency lists, so paths through a hub are never enumerated.
    """
    edges = network.links.rows.select("src", "dst")
    degrees = Checkpointed(
        add_reverse_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    ranked_edges = join_node_attributes(edges, degrees).selectExpr(
        "src",
        "dst",
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS leads_up",
    )
    is_reversed = F.col("is_reversed")
    adjacency = Staged(
        add_reverse_edges(ranked_edges)
        .filter(F.col("leads_up") != is_reversed)
        .groupBy("src")
        .agg(
            F.collect_list(F.when(~is_reversed, F.col("dst"))).alias("payees"),
            F.collect_list(F.when(is_reversed, F.col("dst"))).alias("payers"),
        ),
        entries=total(F.size("payees") + F.size("payers")),
    )

    # Adjacency lists make rows wide, so base the broadcast decision on the entry count rather than the row count.
    num_entries = adjacency.metrics["entries"]
    with_payers = lookup(
        edges, adjacency.rows.select("src", "payers"), "src", "inner", size=num_entries
    )
    with_neighbors = lookup(
        with_payers,
        adjacency.rows.selectExpr("src AS dst", "payees"),
        "dst",
        "inner",
        num_entries,
        edges,
    )
    three_cycles = with_neighbors.select(
        "src", "dst", F.explode(F.array_intersect("payees", "payers"))
    )
    two_cycles = adjacency.rows.select(
        "src", F.explode(F.array_intersect("payees", "payers"))
    )

    counts = (
        _explode_cycle_nodes(two_cycles)
        .union(_explode_cycle_nodes(three_cycles))
        .groupBy("node")
        .agg(
            F.count_if(F.col("length") == 2).alias("two_cycles"),
            F.count_if(F.col("length") == 3).alias("three_cycles"),
        )
    )
    return network.nodes.rows.join(counts, "node").drop("node")


def _explode_cycle_nodes(cycles: DataFrame) -> DataFrame:
    """Explode each cycle into one row per node, with the cycle's ``length``."""
    return cycles.select(
        F.explode(F.array(*cycles.columns)).alias("node"),
        F.lit(len(cycles.columns)).alias("length"),
    )

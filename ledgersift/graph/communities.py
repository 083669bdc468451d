"""Community detection on the account graph, using a parallel variant of the Louvain method.

Nodes move to the neighboring community with the highest modularity gain. Each community is then collapsed
into one node of a coarser graph, and the process repeats. Weights are integers and all random choices are
seeded, so the result is deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import total
from ledgersift.graph.network import (
    AccountGraph,
    join_node_attributes,
    add_reverse_edges,
    assign_group_ids,
)
from ledgersift.operators.joins import IterativeLookupJoin, hot_key_condition, lookup
from ledgersift.operators.partitions import num_tasks_for_rows
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged

_HUB_SALT_BUCKETS = 64


def find_communities(graph: AccountGraph, min_gain: float = 0.01) -> DataFrame:
    """Assign each account to a community and report the overall ``modularity``.

    Each sweep lets every node move once. When a sweep gains less than ``min_gain``, the graph is coarsened
    so that communities become nodes. The search stops only when a new level does not improve modularity.
    """
    edges = _sum_edge_weights(
        add_reverse_edges(graph.links.rows.withColumnRenamed("transfers", "weight"))
    )
    total_degree = edges.metrics["weight"]
    degrees = edges.rows.groupBy(F.col("src").alias("community")).agg(
        F.sum("weight").alias("degree")
    )
    levels: list[CountedFrame] = []
    state = _init_singleton_communities(degrees)
    modularity = (
        _compute_modularity(state, F.lit(total_degree), total_degree)
        if total_degree
        else 0.0
    )
    while edges.count:
        prev_modularity = modularity
        state, modularity = _run_sweeps(
            state, modularity, edges, total_degree, len(levels), min_gain
        )
        if modularity == prev_modularity:
            break
        levels.append(state)
        with edges:
            cut_edges = join_node_attributes(edges.rows, state).filter(
                "src_community != dst_community"
            )
            edges = _sum_edge_weights(
                cut_edges.selectExpr(
                    "src_community AS src", "dst_community AS dst", "weight"
                )
            )
        state = _init_singleton_communities(
            state.rows.groupBy("community").agg(F.sum("degree").alias("degree"))
        )

    members = graph.nodes.rows.withColumnRenamed("node", "label")
    for level in levels:
        joined = lookup(
            members,
            level.rows.selectExpr("node AS label", "community"),
            "label",
            size=level.count,
        )
        members = joined.selectExpr("acct_id", "coalesce(community, label) AS label")
    communities = assign_group_ids(members, "community")
    for intermediate in (edges, state, *levels):
        intermediate.discard()
    return communities.withColumn("modularity", F.lit(modularity))


def _init_singleton_communities(degrees: DataFrame) -> CountedFrame:
    return Staged(degrees.selectExpr("community AS node", "degree", "community"))


def _run_sweeps(
    state: CountedFrame,
    modularity: float,
    edges: CountedFrame,
    total_degree: int,
    level: int,
    min_gain: float,
) -> tuple[CountedFrame, float]:
    """Run sweeps until the modularity gain falls below ``min_gain``. A sweep with no gain is rolled back."""
    is_hub = hot_key_condition(edges.rows.selectExpr("src AS node"), ["node"])
    num_partitions = num_tasks_for_rows(edges.rows.sparkSession, edges.count // 2)
    with IterativeLookupJoin(edges.rows, ["dst"]) as neighbors:
        for sweep in count():
            # Moving all nodes at once would make neighbors oscillate, so update two seeded halves in sequence.
            in_first_half = F.xxhash64(F.lit(level), F.lit(sweep), "node") < 0
            with Checkpointed(
                _move_nodes(
                    in_first_half,
                    state,
                    neighbors,
                    total_degree,
                    is_hub,
                    num_partitions,
                )
            ) as mid_state:
                new_state = Staged(
                    _move_nodes(
                        ~in_first_half,
                        mid_state,
                        neighbors,
                        total_degree,
                        is_hub,
                        num_partitions,
                    )
                )
            new_modularity = _compute_modularity(
                new_state,
                edges.metrics["weight"] - _intra_community_weight(new_state, neighbors),
                total_degree,
            )
            if new_modularity <= modularity:
                new_state.discard()
                return state, modularity
            state.discard()
            if new_modularity - modularity < min_gain:
                return new_state, new_modularity
            state, modularity = new_state, new_modularity


def _intra_community_weight(
    state: CountedFrame, neighbors: IterativeLookupJoin
) -> Column:
    """Sum the edge weights within communities. Edges are symmetric, so one direction is summed and doubled."""
    one_way_edges = neighbors.join(
        state.rows.selectExpr("node AS dst", "community"), state.count
    ).filter("src < dst")
    assignments = state.rows.selectExpr(
        "node AS src", "community", "0 AS weight", "true AS is_home"
    )
    combined = one_way_edges.selectExpr(
        "src", "community", "weight", "false AS is_home"
    ).union(assignments)
    intra_weights = combined.groupBy("src", "community").agg(
        F.expr("if(bool_or(is_home), sum(weight), 0) AS weight")
    )
    return intra_weights.agg(2 * total("weight")).scalar()


def _compute_modularity(
    state: CountedFrame, cut_weight: Column, total_degree: int
) -> float:
    """Compute modularity from integer sums, so equivalent assignments compare exactly equal."""
    volumes = state.rows.groupBy("community").agg(
        F.sum("degree").cast("decimal(18,0)").alias("volume")
    )
    sum_of_squares, cut = (
        volumes.agg(F.sum(F.col("volume") * F.col("volume")))
        .select("*", cut_weight)
        .first()
    )
    return ((total_degree - cut) * total_degree - int(sum_of_squares)) / total_degree**2


def _sum_edge_weights(edges: DataFrame) -> CountedFrame:
    return Staged(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
        weight=total("weight"),
    )


def _move_nodes(
    is_active: Column,
    state: CountedFrame,
    neighbors: IterativeLookupJoin,
    total_degree: int,
    is_hub: Column,
    num_partitions: int,
) -> DataFrame:
    """Assign each active node to the best of its current community and its neighbors' communities.

    The edges are not reshuffled. Candidates are shuffled once by node, with hubs salted by community to avoid skew.
    """
    volumes = state.rows.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.bool_and(is_active).alias("may_empty")
    )
    members = lookup(state.rows, volumes, "community", size=state.count)
    community_cols = volumes.columns
    neighbor_communities = neighbors.join(
        members.selectExpr("node AS dst", *community_cols), state.count
    )
    candidates = (
        neighbor_communities.selectExpr("src AS node", *community_cols, "weight")
        .union(members.selectExpr("node", *community_cols, "0 AS weight"))
        .filter(is_active)
        .withColumn(
            "lane",
            F.when(
                is_hub, F.pmod(F.hash("community"), F.lit(_HUB_SALT_BUCKETS))
            ).otherwise(0),
        )
        .repartition(num_partitions, "node", "lane")
        .groupBy("node", "lane", *community_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hub, _HUB_SALT_BUCKETS - 1).otherwise(0))
    )
    assignments = (
        state.rows.filter(is_active)
        .withColumnRenamed("community", "home")
        .withColumn("lane", salts)
    )
    candidates = candidates.join(
        assignments.repartition(num_partitions, "node", "lane").hint("shuffle_hash"),
        ["node", "lane"],
    )
    # Prevent two communities from moving into each other in the same step, which would only swap their labels.
    candidates = candidates.filter("NOT may_empty OR community <= home")

    gain = f"weight - degree * ((volume - if(community = home, degree, 0)) / {total_degree})"
    best_community = F.expr(
        f"max(struct({gain}, community = home, community)).community AS community"
    )
    return state.rows.filter(~is_active).unionByName(
        candidates.groupBy("node", "degree").agg(best_community)
    )

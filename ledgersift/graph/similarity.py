"""Jaccard similarity join that finds accounts with mostly the same counterparties, a sign of common control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.graph.network import (
    AccountGraph,
    join_node_attributes,
    add_reverse_edges,
)
from ledgersift.operators.joins import lookup, apply_bloom_filter
from ledgersift.operators.ordered import with_group_rank
from ledgersift.sources.scratch import Staged, materialize

# Counterparties above this degree, such as large merchants, are hubs. Sharing one carries no signal.
HUB_DEGREE_THRESHOLD = 1_000
MIN_SHARED_NEIGHBOURS = 3
MIN_JACCARD = 0.5

_ROUNDING_TOLERANCE = 1e-9


def similar_pairs(
    network: AccountGraph,
    hub_neighbours: int = HUB_DEGREE_THRESHOLD,
    min_shared: int = MIN_SHARED_NEIGHBOURS,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Find all account pairs whose neighbour sets, excluding hubs, meet both thresholds. The result is exact.

    Candidates are generated by prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set sorted by
    ascending frequency, two sets can reach the required overlap only if their prefixes share a member.
    The exact overlap is computed only for those candidates.
    """
    sets = _build_neighbour_sets(network, hub_neighbours, min_shared)
    candidates = _candidates(sets, network.nodes.count, min_shared, min_jaccard)
    members = sets.select("owner", "member")
    num_shared = F.col("shared")
    src_members, dst_members = (
        apply_bloom_filter(members.toDF(side, "member"), candidates.rows, [side])
        for side in ("src", "dst")
    )
    overlaps = (
        lookup(src_members, candidates.rows, "src", "inner", size=candidates.count)
        .join(dst_members, ["dst", "member"])
        .groupBy("src", "dst", "sizes")
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", num_shared / (F.col("sizes") - num_shared))
        .filter((num_shared >= min_shared) & (F.col("jaccard") >= min_jaccard))
    )
    return join_node_attributes(materialize(overlaps), network.nodes).select(
        F.col("src_acct_id").alias("acct_a"),
        F.col("dst_acct_id").alias("acct_b"),
        num_shared,
        "jaccard",
    )


def _build_neighbour_sets(
    network: AccountGraph, hub_neighbours: int, min_size: int
) -> DataFrame:
    """Return one row per ``owner`` and non-hub ``member`` that also occurs in another set, with the set's ``size``.

    ``left`` is the suffix length: this member plus all that follow it in ascending frequency order.
    """
    neighbours = materialize(
        add_reverse_edges(network.links.rows).select("src", "dst").distinct()
    )
    degrees = neighbours.groupBy("dst").agg(F.count("*").alias("degree"))
    non_hubs = degrees.filter(F.col("degree") <= hub_neighbours)
    memberships = lookup(neighbours, non_hubs, "dst", "inner", size=network.nodes.count)
    return materialize(
        with_group_rank(memberships, ["src"], [F.col("degree"), F.col("dst")])
        .filter((F.col("group_rows") >= min_size) & (F.col("degree") > 1))
        .selectExpr(
            "src AS owner",
            "dst AS member",
            "group_rows AS size",
            "group_rows - rank + 1 AS left",
        )
    )


def _candidates(
    sets: DataFrame, owners: int, min_shared: int, min_jaccard: float
) -> Staged:
    """Return pairs of owners whose prefixes share a member. Excluding hubs bounds the self-join's fan-out per key.

    Each member toggles one bit of its owner's bitmap signature. Every bit that differs between two signatures implies
    a member in only one of the sets, which prunes most pairs before the shuffle (Sandes, Teodoro and Melo, 2020).
    """
    min_overlap = F.greatest(
        F.lit(min_shared), min_jaccard * F.col("size") - _ROUNDING_TOLERANCE
    )
    signatures = sets.groupBy("owner").agg(
        F.expr("bit_xor(shiftleft(1L, hash(member) & 63)) AS signature")
    )
    prefixes = lookup(
        sets.filter(F.col("left") >= min_overlap),
        signatures,
        "owner",
        "inner",
        size=owners,
    )
    total_size = F.col("src_size") + F.col("dst_size")
    required_overlap = (
        total_size * min_jaccard / (1 + min_jaccard) - _ROUNDING_TOLERANCE
    )
    max_overlap = (total_size - F.expr("bit_count(src_signature ^ dst_signature)")) / 2
    return Staged(
        prefixes.toDF("src", "member", "src_size", "src_left", "src_signature")
        .join(
            prefixes.toDF("dst", "member", "dst_size", "dst_left", "dst_signature"),
            "member",
        )
        .filter(max_overlap >= F.greatest(required_overlap, F.lit(min_shared)))
        .filter(
            (F.col("src") < F.col("dst"))
            & (F.least("src_left", "dst_left") >= required_overlap)
        )
        .select("src", "dst", total_size.alias("sizes"))
        .distinct()
    )

"""The transfer graph as node and edge DataFrames, with helpers shared by the graph algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import IterativeLookupJoin, lookup, union_all
from ledgersift.operators.ordered import with_group_rank
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged

_PRUNING_RATIO = 10
_MIN_ROWS_TO_PRUNE = 100


def to_edges(transfers: DataFrame) -> DataFrame:
    """Rename the payer column to ``src`` and the payee column to ``dst``."""
    return transfers.withColumnsRenamed({"from_acct": "src", "to_acct": "dst"})


@dataclass(frozen=True)
class AccountGraph:
    """A directed graph of all accounts, without self-loops.

    ``nodes`` has ``acct_id`` and a numeric ID, ``node``, that sorts the same way and is a cheaper join key.
    ``links`` has one row per edge: the node IDs ``src`` and ``dst``, and the number of ``transfers``.
    """

    nodes: CountedFrame
    links: CountedFrame

    @classmethod
    def of(cls, transfers: DataFrame) -> AccountGraph:
        """Build the graph from typed transfers in a single scan."""
        with Staged(
            to_edges(transfers)
            .groupBy("src", "dst")
            .agg(F.count("*").alias("transfers"))
        ) as pairs:
            accounts = (
                pairs.rows.selectExpr("explode(array(src, dst)) AS acct_id")
                .dropna()
                .distinct()
            )
            nodes = _assign_node_ids(accounts)
            edges = join_node_attributes(
                pairs.rows.filter("src != dst"), nodes, key="acct_id"
            )
            return cls(
                nodes,
                Staged(
                    edges.selectExpr("src_node AS src", "dst_node AS dst", "transfers")
                ),
            )


def _assign_node_ids(accounts: DataFrame) -> CountedFrame:
    """Use each account's rank as its node ID. Unlike a generated ID, the rank does not depend on partitioning."""
    return Checkpointed(
        with_group_rank(accounts, [], [F.col("acct_id")]).selectExpr(
            "acct_id", "rank AS node"
        )
    )


def join_node_attributes(
    edges: DataFrame, attributes: CountedFrame, key: str = "node"
) -> DataFrame:
    """Inner join node attributes to both endpoints of each edge, as ``src_*`` and ``dst_*`` columns."""
    joined = edges
    for side in ("src", "dst"):
        renamed = attributes.rows.toDF(
            *(
                side if name == key else f"{side}_{name}"
                for name in attributes.rows.columns
            )
        )
        joined = lookup(
            joined, renamed, side, "inner", size=attributes.count, skewed_like=edges
        )
    return joined


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with an ``is_reversed`` flag."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, is_reversed)",
        *other_cols,
    )


def assign_group_ids(members: DataFrame, kind: str) -> DataFrame:
    """Replace each account's ``label`` with a group ID (the group's minimum ``acct_id``) and the group size."""
    labels = Checkpointed(members.select("acct_id", "label"))
    groups = labels.rows.groupBy("label").agg(
        F.min("acct_id").alias(f"{kind}_id"), F.count("*").alias(f"{kind}_size")
    )
    return lookup(labels.rows, groups, "label", size=labels.count).drop("label")


def propagate_minimum(
    edges: DataFrame,
    initial: DataFrame,
    message: Column,
    layer: Sequence[str] = (),
    least_offer: Column | None = None,
) -> CountedFrame:
    """Propagate minimum values along edges until convergence. Returns ``node`` and ``value``.

    ``message`` computes the value an edge sends from the edge's columns and its source's ``value``. It must
    never be less than that value; null sends nothing. ``least_offer`` is a lower bound on any message an edge
    can send. Propagation runs independently for each combination of the ``layer`` columns.

    Only nodes updated in the previous iteration send messages, and only recently updated state is rewritten.
    Once most of that state has stopped changing, it is moved out of the working set, and edges that can no longer
    improve their destination are pruned. This avoids rescanning the whole graph at every step of a long path.
    """
    value = F.col("value")
    node_keys = ["node", *layer]

    def checkpoint_state(df: DataFrame) -> CountedFrame:
        return Checkpointed(df, changed=F.count_if("has_changed"))

    with ExitStack() as stack:
        state = checkpoint_state(
            initial.select(*node_keys, value, F.lit(True).alias("has_changed"))
        )
        edges, snapshots = (
            edges.withColumn(
                "to_beat", F.lit(None).cast(initial.schema["value"].dataType)
            ),
            [],
        )
        while True:
            with IterativeLookupJoin(edges, ["src", *layer]) as out_edges:
                while state.metrics["changed"] and not _should_prune(state, snapshots):
                    with state:
                        state = checkpoint_state(
                            _aggregate_messages(state, out_edges, message, layer)
                        )
            snapshots.append(stack.enter_context(state))
            if not state.metrics["changed"]:
                values = union_all([snapshot.rows for snapshot in snapshots])
                return Staged(
                    values.groupBy(*node_keys).agg(F.min(value).alias("value"))
                )
            state = checkpoint_state(state.rows.filter("has_changed"))
            lower_bound = state.rows.agg(F.min(value)).scalar()
            lower_bound = (
                lower_bound
                if least_offer is None
                else F.greatest(lower_bound, least_offer)
            )
            edges = stack.enter_context(
                Staged(_prune_edges(edges, snapshots[-1], lower_bound, layer))
            ).rows


def _should_prune(state: CountedFrame, snapshots: Sequence[CountedFrame]) -> bool:
    """Return whether pruning is worth a full edge scan: few rows are changing and many are new since the last prune."""
    snapshot_rows = sum(snapshot.count for snapshot in snapshots)
    min_rows = max(
        _MIN_ROWS_TO_PRUNE,
        _PRUNING_RATIO * state.metrics["changed"],
        snapshot_rows / _PRUNING_RATIO,
    )
    return state.count >= min_rows


def _aggregate_messages(
    state: CountedFrame,
    out_edges: IterativeLookupJoin,
    message: Column,
    layer: Sequence[str],
) -> DataFrame:
    senders = state.rows.filter("has_changed").selectExpr(
        "node AS src", *layer, "value"
    )
    messages = (
        out_edges.join(senders, state.metrics["changed"])
        .withColumn("value", message)
        .filter("value IS NOT NULL AND (to_beat IS NULL OR value < to_beat)")
        .selectExpr("dst AS node", *layer, "value", "NULL AS held")
    )
    candidates = state.rows.selectExpr("node", *layer, "value", "value AS held").union(
        messages
    )
    has_changed = ~F.min("value").eqNullSafe(F.min("held"))
    return candidates.groupBy("node", *layer).agg(
        F.min("value").alias("value"), has_changed.alias("has_changed")
    )


def _prune_edges(
    edges: DataFrame, values: CountedFrame, lower_bound: Column, layer: Sequence[str]
) -> DataFrame:
    """Store each destination's best known value in ``to_beat``, and drop edges that cannot improve on it."""
    dst_values = values.rows.selectExpr("node AS dst", *layer, "value AS held")
    joined = lookup(edges, dst_values, ["dst", *layer], size=values.count).withColumn(
        "to_beat", F.least("to_beat", "held")
    )
    return joined.filter(F.isnull("to_beat") | (lower_bound < F.col("to_beat"))).drop(
        "held"
    )

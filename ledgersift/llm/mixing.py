"""Mix sources to target weights by capped water-filling, using only Spark SQL functions.

Only ids, sources and sizes are shuffled to build the sampling plan, which has one row per source. Neither
the number of sources nor the size of a source is limited by the capacity of a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.columns import index_range, null_to_empty, split_on_whitespace
from ledgersift.llm.tables import unpack_row, pack_row
from ledgersift.operators.joins import lookup
from ledgersift.operators.ordered import TotalSpec, with_group_rank, running_totals
from ledgersift.sources.scratch import Staged

# Document sizes are summed into 2 ** 12 ranges of the sampling hash, so only one range per source is sorted.
_RANGE_BITS = 12

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


@dataclass(frozen=True)
class MixSettings:
    """The budget is ``budget_share`` times the corpus size, and each source is capped at ``max_epochs`` epochs."""

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 0:
            raise ValueError("the budget and the number of epochs cannot be negative")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_group_rank(
            sources, [], [F.isnull("source"), null_to_empty("source")]
        )
        return ranked.withColumn(
            "weight",
            F.lit(list(weights))[((F.col("rank") - 1) % len(weights)).cast("int")],
        )

    return assign_weights


class SourceMix:
    """Computes how many times each document is sampled into a mix. Document size is measured in words.

    The budget is allocated by weight. A source that would exceed ``max_epochs`` is capped, and its
    excess is redistributed until no source is over its cap. Each document is included once per full
    epoch of its source. For the final partial epoch, documents are sampled in order of a seeded hash
    of their ``doc_id`` as long as that brings the source closer to its target, so the error is at
    most half a document. Sampling does not depend on partitioning.

    Null is treated as a separate source. A null text has size 0. Null or negative weights count as 0. If
    all weighted sources are capped, the mix stays below the budget. Rows in a source with the same
    ``doc_id``, including null, are sampled together. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        settings: MixSettings = MixSettings(),
    ) -> None:
        self._docs = docs
        self._lot = F.xxhash64(F.lit(settings.seed), "doc_id").alias("lot")
        size = F.size(split_on_whitespace("text")).cast("long").alias("size")
        self._sized = Staged(
            docs.select("doc_id", "source", _null_safe_source_key(), self._lot, size)
        ).rows
        sources = self._sized.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        with Staged(_allocate_source_budgets(weight_fn(sources), settings)) as targets:
            self._plan = Staged(
                targets.rows.join(
                    _find_partial_epoch_cutoffs(self._sized, targets),
                    "source_key",
                    "left",
                )
            )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target``."""
        return self._plan.rows.select("source", "source_size", "weight", "target")

    def takings(self) -> DataFrame:
        """Return each document's ``size``, number of ``copies``, sampled word count (``taken``) and source target."""
        return self._with_copies(self._sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with a zero-based ``epoch`` that overwrites any column of that name."""
        with_copies = self._with_copies(
            pack_row(self._docs, _null_safe_source_key(), self._lot)
        )
        return unpack_row(with_copies, epoch=F.explode(index_range(F.col("copies"))))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        plan = self._plan.rows.drop("source")
        joined = lookup(
            df,
            plan,
            "source_key",
            "inner",
            size=self._plan.count,
            skewed_like=self._sized,
        )
        is_sampled = (F.col("remainder") > 0) & F.coalesce(
            F.col("lot") < F.col("first_left_out"), F.lit(True)
        )
        return joined.withColumn("copies", F.col("epochs") + is_sampled.cast("int"))


def _null_safe_source_key() -> Column:
    """Build a non-null join key so that rows with a null source also match."""
    return null_to_empty(F.concat(F.lit("="), F.col("source").cast("string"))).alias(
        "source_key"
    )


def _allocate_source_budgets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's ``target`` size, split into full ``epochs`` and a ``remainder``.

    Sources saturate in order of their cap-to-weight ratio. Capping the first k sources and distributing
    the remaining budget gives a water level per unit of weight. The level rises while the next source
    exceeds its cap and falls afterwards, so its maximum is where iterative redistribution converges.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * settings.max_epochs
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    with_totals = running_totals(
        weighted.withColumn(
            "brim", F.coalesce(F.try_divide(cap, weight), F.lit(float("inf")))
        ),
        [],
        ["brim", "source_key"],
        size_before=TotalSpec("source_size", "before"),
        size_all=TotalSpec("source_size", "group"),
        weight_before=TotalSpec("weight", "before"),
        weight_all=TotalSpec("weight", "group"),
    ).fillna(0, ["size_before", "weight_before"])
    remaining_budget = (
        F.col("size_all") * settings.budget_share
        - F.col("size_before") * settings.max_epochs
    )
    candidate_levels = F.try_divide(
        remaining_budget, F.col("weight_all") - F.col("weight_before")
    )
    water_level = (
        with_totals.filter(weight > 0).agg(F.max(candidate_levels)).first()[0] or 0.0
    )

    target = F.least(cap, weight * water_level).cast("double")
    epochs = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    ).cast("int")
    return with_totals.select(
        "source_key",
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * F.col("source_size")).alias("remainder"),
    )


def _find_partial_epoch_cutoffs(doc_sizes: DataFrame, targets: Staged) -> DataFrame:
    """Find the lowest sampling hash (``lot``) excluded from each source's partial epoch.

    The cutoff is null if every document is sampled. Sources without a partial epoch have no row.
    """

    def source_window(order_col: str) -> Window:
        return Window.partitionBy("source_key").orderBy(order_col)

    def size_before(order_col: str) -> Column:
        return F.sum("size").over(source_window(order_col)) - F.col("size")

    bucketed = doc_sizes.withColumn("range", F.shiftright("lot", 64 - _RANGE_BITS))
    range_totals = (
        bucketed.groupBy("source_key", "range")
        .agg(F.sum("size").alias("size"), F.min("lot").alias("lowest"))
        .withColumns(
            {
                "before": size_before("range"),
                "next_lot": F.lead("lowest").over(source_window("range")),
            }
        )
    )
    cutoff_ranges = (
        lookup(
            range_totals,
            targets.rows.select("source_key", "remainder"),
            "source_key",
            "inner",
            size=targets.count,
        )
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("source_key", "range", "remainder - before AS wanted", "next_lot")
    )
    hash_totals = (
        lookup(
            bucketed,
            cutoff_ranges,
            ["source_key", "range"],
            "inner",
            size=targets.count,
        )
        .groupBy("source_key", "wanted", "next_lot", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "overshoots", size_before("lot") + F.col("size") / 2 > F.col("wanted")
        )
    )
    return hash_totals.groupBy("source_key").agg(
        F.expr("min(if(overshoots, lot, next_lot)) AS first_left_out")
    )

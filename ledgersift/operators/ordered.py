"""Exact running totals and ranks over groups of any size.

A window function processes each group in one task, which fails for a hot key such as a payment processor's
account, or for a global ranking. Here large groups are range-partitioned into slices by their sort order. The
window runs per slice, and a small table of offsets adds the totals of the other slices. Slice boundaries
come from a sample, which affects only load balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.operators.joins import lookup
from ledgersift.session import MIN_SLICE_ROWS_KEY, get_setting
from ledgersift.sources.scratch import Checkpointed, CountedFrame, Staged

_TARGET_SLICE_ROWS = 2_000_000
_SLICES_PER_CORE = 4
_MAX_SLICES = 50_000
_MAX_LARGE_GROUPS = 500_000
_SAMPLES_PER_SLICE = 20

_FRAME_END_BY_SPAN = {
    "before": -1,
    "through": Window.currentRow,
    "group": Window.unboundedFollowing,
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TotalSpec:
    """A sum or maximum of a column over the preceding rows, up to and including the current row, or the whole group.

    The total is null if the window frame has no values.
    """

    column: str
    span: Literal["before", "through", "group"] = "through"
    kind: Literal["sum", "max"] = "sum"

    def aggregate(self, column: str) -> Column:
        """Apply this spec's aggregate function to a column."""
        return F.sum(column) if self.kind == "sum" else F.max(column)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge the totals of two disjoint sets of rows."""
        return (
            F.coalesce(left + right, left, right)
            if self.kind == "sum"
            else F.greatest(left, right)
        )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: TotalSpec
) -> DataFrame:
    """Add one total column per keyword argument, computed within each group of non-null ``keys``.

    ``order`` lists non-null columns, sorted ascending, that uniquely identify a row within its group; aggregate
    tied rows first. Without keys, all rows form one group.
    """
    if not keys:
        return running_totals(
            rows.withColumn("_all", F.lit(0)), ["_all"], order, **totals
        ).drop("_all")

    staged = Staged(rows)
    boundaries = _sample_slice_boundaries(staged, keys, order)
    if boundaries is None:
        return staged.rows.withColumns(
            window_totals(totals, Window.partitionBy(*keys).orderBy(*order))
        )

    slice_keys = [*keys, "_slice"]
    local_totals = _with_slice_id(
        staged.rows, boundaries, keys, order, "left"
    ).withColumns(
        window_totals(totals, Window.partitionBy(*slice_keys).orderBy(*order))
    )
    offsets = _compute_slice_offsets(
        _with_slice_id(staged.rows, boundaries, keys, order, "inner"), keys, totals
    )
    combined = {
        name: spec.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, spec in totals.items()
    }
    # Each boundary adds at most two offset rows, so the offsets are also small enough to broadcast.
    joined = local_totals.join(F.broadcast(offsets), slice_keys, "left")
    return joined.withColumns(combined).select(*rows.columns, *totals)


def window_totals(
    totals: Mapping[str, TotalSpec], window: WindowSpec
) -> dict[str, Column]:
    """Build the totals as plain window functions, for groups that are known to fit in one task."""
    return {
        name: spec.aggregate(spec.column).over(_window_frame(window, spec.span))
        for name, spec in totals.items()
    }


def _window_frame(window: WindowSpec, span: str) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, _FRAME_END_BY_SPAN[span])


def _rows_per_task(staged: Staged, max_slices: int) -> int:
    """Return how many rows of one group a task should process, so the input forms at most ``max_slices`` slices."""
    spark = staged.rows.sparkSession
    even_split = staged.count // (
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return max(
        get_setting(spark, MIN_SLICE_ROWS_KEY),
        min(_TARGET_SLICE_ROWS, even_split),
        staged.count // max_slices,
    )


def _sample_for_slicing(staged: Staged, max_slices: int) -> DataFrame | None:
    """Sample about ``_SAMPLES_PER_SLICE`` rows per slice, or return None if the input fits in one task."""
    task_rows = _rows_per_task(staged, max_slices)
    return (
        staged.rows.sample(min(1.0, _SAMPLES_PER_SLICE / task_rows), seed=0)
        if staged.count > task_rows
        else None
    )


def _sample_slice_boundaries(
    staged: Staged, keys: Sequence[str], order: Sequence[str]
) -> CountedFrame | None:
    """Return each large group's sorted slice boundaries (at most about ``_MAX_SLICES`` in total), or None."""
    sample = _sample_for_slicing(staged, _MAX_SLICES)
    if sample is None:
        return None
    boundaries = Checkpointed(
        sample.withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_place") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts")),
        longest=F.max(F.size("_cuts")),
    )
    return boundaries if boundaries.count else None


def _with_slice_id(
    rows: DataFrame,
    boundaries: CountedFrame,
    keys: Sequence[str],
    order: Sequence[str],
    how: str,
) -> DataFrame:
    """Assign each row a slice ID by binary search over its group's boundaries."""
    sliced = rows.join(F.broadcast(boundaries.rows), list(keys), how).withColumn(
        "_slice", F.lit(0)
    )
    slice_id = F.col("_slice")
    for power in reversed(range(boundaries.metrics["longest"].bit_length())):
        step = 1 << power
        is_after_boundary = F.get("_cuts", slice_id + (step - 1)) < F.struct(*order)
        sliced = sliced.withColumn(
            "_slice", slice_id + F.when(is_after_boundary, step).otherwise(0)
        )
    return sliced.drop("_cuts")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], totals: Mapping[str, TotalSpec]
) -> DataFrame:
    """Compute each slice's offsets: what the other slices in its group contribute to its totals."""
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.column).alias(name) for name, spec in totals.items())
    )
    asc_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = []
    for name, spec in totals.items():
        offset = spec.aggregate(name).over(_window_frame(asc_window, "before"))
        if spec.span == "group":
            desc_window = Window.partitionBy(*keys).orderBy(F.desc("_slice"))
            offset = spec.combine(
                offset, spec.aggregate(name).over(_window_frame(desc_window, "before"))
            )
        offsets.append(offset.alias(f"_carried_{name}"))
    return slice_totals.select(*keys, "_slice", *offsets)


def apply_by_group_size(
    rows: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to the groups that fit in one task, and ``large_fn`` to the few that do not.

    Both must produce the same result. Nearly all accounts are small, so they skip the extra
    passes needed to split a group. The broadcast list of large groups is bounded by ``_MAX_LARGE_GROUPS``.
    """
    staged = Staged(rows)
    sample = _sample_for_slicing(staged, _MAX_LARGE_GROUPS)
    if sample is not None:
        large_groups = Checkpointed(
            sample.groupBy(*keys).count().filter(F.col("count") >= _SAMPLES_PER_SLICE)
        )
        if large_groups.count:
            large_keys = F.broadcast(large_groups.rows)
            small_result = small_fn(
                staged.rows.join(large_keys, list(keys), "left_anti")
            )
            return small_result.unionByName(
                large_fn(staged.rows.join(large_keys, list(keys), "left_semi"))
            )
    return small_fn(staged.rows)


def running_totals_by_time(
    rows: DataFrame, keys: Sequence[str], time_col: str, **totals: TotalSpec
) -> DataFrame:
    """Compute ``running_totals`` ordered by a timestamp column, allowing any number of ties.

    ``before`` covers strictly earlier timestamps; ``through`` also includes all rows with the current timestamp.
    """
    frame_ends = {
        "before": "INTERVAL '0.000001' SECOND PRECEDING",
        "through": "CURRENT ROW",
    }
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {time_col} RANGE BETWEEN UNBOUNDED PRECEDING"

    def apply_range_window(group_rows: DataFrame) -> DataFrame:
        return group_rows.withColumns(
            {
                name: F.expr(
                    f"{spec.kind}({spec.column}) OVER ({window_sql} AND {frame_ends[spec.span]})"
                )
                for name, spec in totals.items()
            }
        )

    def preaggregate_and_join(group_rows: DataFrame) -> DataFrame:
        per_timestamp = group_rows.groupBy(*keys, time_col).agg(
            *(
                spec.aggregate(spec.column).alias(f"_{name}")
                for name, spec in totals.items()
            )
        )
        timestamp_specs = {
            name: replace(spec, column=f"_{name}") for name, spec in totals.items()
        }
        cumulative = running_totals(per_timestamp, keys, [time_col], **timestamp_specs)
        return lookup(
            group_rows, cumulative.select(*keys, time_col, *totals), [*keys, time_col]
        )

    return apply_by_group_size(
        rows, keys, apply_range_window, preaggregate_and_join
    ).select(*rows.columns, *totals)


def with_group_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the group size as ``group_rows``.

    ``order`` is ascending and must have no ties; negate a numeric column to rank in descending order.
    """
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order)}
    prepared = rows.withColumns({**sort_keys, "_one": F.lit(1)})
    ranked = running_totals(
        prepared,
        keys,
        list(sort_keys),
        rank=TotalSpec("_one"),
        group_rows=TotalSpec("_one", "group"),
    )
    return ranked.drop(*sort_keys, "_one")

"""Tests that skew-handling operators return exact results and actually split hot keys."""

import math
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgersift.operators import ordered, partitions
from ledgersift.operators.joins import (
    IterativeLookupJoin,
    hot_key_condition,
    lookup,
    apply_bloom_filter,
)
from ledgersift.operators.ordered import (
    TotalSpec,
    with_group_rank,
    running_totals,
    running_totals_by_time,
)
from ledgersift.operators.quantiles import exact_quantiles, value_counts
from ledgersift.plans.catalog import get_named_queries
from ledgersift.session import BROADCAST_ROWS_KEY
from ledgersift.sources.scratch import Staged
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = np.where(
        rng.random(3_000) < 0.8, "hot", rng.integers(0, 100, 3_000).astype(str)
    )
    return pd.DataFrame(
        {
            "key": keys,
            "place": rng.permutation(3_000),
            "number": rng.integers(-500, 500, 3_000),
        }
    )


def test_running_totals_accumulate_across_slices(spark, small_slices, skewed):
    totals_df = running_totals(
        spark.createDataFrame(skewed),
        ["key"],
        ["place"],
        so_far=TotalSpec("number"),
        record=TotalSpec("number", "before", "max"),
        overall=TotalSpec("number", "group"),
    )
    actual = totals_df.toPandas().sort_values("place", ignore_index=True)
    groups = skewed.sort_values("place", ignore_index=True).groupby("key").number
    np.testing.assert_array_equal(actual.so_far, groups.cumsum())
    np.testing.assert_array_equal(
        actual.record, groups.transform(lambda values: values.cummax().shift())
    )
    np.testing.assert_array_equal(actual.overall, groups.transform("sum"))


def test_running_totals_by_time_treats_equal_timestamps_as_peers(
    spark, small_slices, skewed
):
    input_pdf = skewed.assign(second=(skewed.place // 3 - 400).clip(lower=0))
    timestamp_col = F.expr(
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' + second * INTERVAL '1' SECOND"
    )
    totals_df = running_totals_by_time(
        spark.createDataFrame(input_pdf).withColumn("at", timestamp_col),
        ["key"],
        "at",
        before=TotalSpec("number", "before"),
        record=TotalSpec("number", kind="max"),
    )
    actual = totals_df.toPandas().sort_values("place")
    per_second = (
        input_pdf.groupby(["key", "second"]).number.agg(["sum", "max"]).groupby("key")
    )
    row_index = pd.MultiIndex.from_frame(
        input_pdf.sort_values("place")[["key", "second"]]
    )
    np.testing.assert_array_equal(
        actual.before,
        per_second["sum"].transform(lambda sums: sums.cumsum().shift())[row_index],
    )
    np.testing.assert_array_equal(actual.record, per_second["max"].cummax()[row_index])


def test_only_hot_keys_are_split_into_slices(spark, small_slices, skewed):
    staged = Staged(spark.createDataFrame(skewed))
    boundaries = ordered._sample_slice_boundaries(staged, ["key"], ["place"])
    slice_sizes_df = (
        ordered._with_slice_id(staged.rows, boundaries, ["key"], ["place"], "left")
        .groupBy("key", "_slice")
        .count()
    )
    assert [row.key for row in boundaries.rows.collect()] == ["hot"]
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(skewed) / 3


def test_rank_is_global_without_partition_keys(spark, small_slices, skewed):
    ranks = with_group_rank(
        spark.createDataFrame(skewed), [], [-F.col("number"), F.col("place")]
    ).toPandas()
    sorted_ranks = ranks.sort_values(["number", "place"], ascending=[False, True])
    assert sorted_ranks["rank"].tolist() == list(range(1, len(skewed) + 1))
    assert set(ranks.group_rows) == {len(skewed)}


def test_quantiles_are_exact(spark, small_slices, skewed):
    counts_df = value_counts(spark.createDataFrame(skewed), ["key"], F.col("number"))
    actual = (
        exact_quantiles(counts_df, ["key"], least=0.0, middle=0.5, high=0.95)
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    expected = skewed.groupby("key").number.quantile([0.0, 0.5, 0.95]).unstack()
    np.testing.assert_allclose(actual[["least", "middle", "high"]], expected)


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 6_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 > 0, 7, nullif(id % 100, 0)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, hot_rows, how):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        lookup(hot_rows, lookup_df, "key", how), hot_rows.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, without_broadcasts, configure, hot_rows
):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup(hot_rows, spark.range(50).toDF("key"), "key")
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 7
            }
        )
        > 2
    )


def test_iterative_join_shuffles_only_lookup_table(spark, without_broadcasts, hot_rows):
    with IterativeLookupJoin(hot_rows, ["key"]) as iterative_join:
        for row_count in (10, 50):
            lookup_df = spark.range(row_count).selectExpr(
                "id AS key", "id * 2 AS found"
            )
            joined_df = iterative_join.join(lookup_df, row_count)
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            assert plan.count("ENSURE_REQUIREMENTS") == 1
            assert_same_rows(joined_df, hot_rows.join(lookup_df, "key"))


def test_hot_key_condition_excludes_rare_keys(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert df.where(hot_key_condition(df, ["key"])).distinct().collect() == [(-1,)]
    assert df.where(~hot_key_condition(df.limit(0), ["key"])).count() == 30_000


@pytest.mark.parametrize(("words", "most_kept"), [(200, 1_200), (-1, 5_000)])
def test_bloom_filter_has_no_false_negatives(spark, configure, words, most_kept):
    configure(BROADCAST_ROWS_KEY, words)
    retained_ids = [
        row.id
        for row in apply_bloom_filter(
            spark.range(5_000), spark.range(1_000), ["id"]
        ).collect()
    ]
    assert (
        set(retained_ids) >= set(range(1_000))
        and len(set(retained_ids)) == len(retained_ids) <= most_kept
    )


@pytest.mark.parametrize(
    "name",
    ["rolling_account_activity", "transfer_quality_report", "counterparty_diversity"],
)
def test_partition_count_scales_with_file_size(spark, awkward_dir, monkeypatch, name):
    file_size = (Path(awkward_dir) / "transfers.parquet").stat().st_size
    monkeypatch.setattr(partitions, "_FILE_BYTES_PER_TASK", math.ceil(file_size / 9))
    result_df = get_named_queries()[name](spark, awkward_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["9"]
    assert_same_rows(result_df, run_reference_sql(name, awkward_dir))

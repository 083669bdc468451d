"""Scale partition counts with data volume, so that the load per task does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.joins import hot_key_condition
from ledgersift.sources import files
from ledgersift.sources.scratch import Staged

_ROWS_PER_TASK = 500_000
_FILE_BYTES_PER_TASK = 8 << 20
_MIN_TASK_LOAD = 0.02
_MAX_TASKS = 100_000
_MAX_SAMPLED_FILES = 100


def num_tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for the given row count."""
    return _clamp_task_count(spark, rows / _ROWS_PER_TASK)


def num_tasks_for_files(rows: DataFrame) -> int:
    """Estimate the number of tasks for a DataFrame from the size of its input files, without counting rows."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    if not paths:
        return _get_shuffle_partitions(spark)
    step = len(paths) // _MAX_SAMPLED_FILES + 1
    sampled_files = (
        files.resolve_hadoop_path(spark, unquote(path))
        for path in sorted(paths)[::step]
    )
    estimated_bytes = step * sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sampled_files
    )
    return _clamp_task_count(spark, estimated_bytes / _FILE_BYTES_PER_TASK)


def _clamp_task_count(spark: SparkSession, full_tasks: float) -> int:
    """Cap the task count, using at least the session's shuffle partitions unless they would be nearly empty."""
    min_tasks = min(
        _get_shuffle_partitions(spark), math.ceil(full_tasks / _MIN_TASK_LOAD)
    )
    return max(1, min_tasks, min(_MAX_TASKS, math.ceil(full_tasks)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-hot keys, repartitioned by key, and the rows of hot keys, not repartitioned.

    Aggregations and windows on the first DataFrame need no further shuffle if their grouping includes the keys.
    """
    is_hot = hot_key_condition(rows, keys)
    return rows.filter(~is_hot).repartition(
        num_tasks_for_files(rows), *keys
    ), rows.filter(is_hot)


def find_shared_digests(flagged_digests: DataFrame) -> Staged:
    """Given (hash, flag) rows, return each ``digest`` that occurs with both flag values."""
    partitioned = flagged_digests.toDF("digest", "side").repartition(
        num_tasks_for_files(flagged_digests), "digest"
    )
    return Staged(
        partitioned.groupBy("digest")
        .agg(F.expr("min(side) != max(side) AS met"))
        .filter("met")
        .drop("met")
    )

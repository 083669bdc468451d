"""Group the occurrences of high-cardinality hashed keys, such as all shingles in a corpus.

Shuffling one row per occurrence would move several times the size of the corpus. Instead, keys are
hash-partitioned into fixed-size buckets, and each slice of texts emits one row of arrays per bucket. Hot keys,
which would skew their bucket, are excluded and handled by Spark's native partial aggregation.
Hot keys are detected by sampling, which affects only the path a key takes, never the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.llm.batches import (
    BatchFunction,
    map_arrow_slices,
    find_run_starts,
    to_list_array,
)
from ledgersift.operators.joins import lookup
from ledgersift.session import MIN_SLICE_ROWS_KEY, get_setting

_BUCKET_ROWS = 2_000_000
_SAMPLES_PER_HOT_KEY = 32
_MAX_HOT_KEYS = 1_000_000


class KeyAggregator(ABC):
    """A per-key aggregate attached to every occurrence, implemented for both the bucketed and hot-key paths."""

    fields: str
    """DDL schema of the integer columns that follow ``key`` in an occurrence."""

    learnt: str
    """DDL schema of the columns added by the aggregation."""

    @abstractmethod
    def of_bucket(
        self, columns: Sequence[np.ndarray], starts: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Aggregate occurrences sorted by key, given the start index of each key."""

    @abstractmethod
    def of_rows(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate a DataFrame of occurrences by ``key``."""


def find_duplicate_keys(
    texts: DataFrame,
    extract_occurrences: BatchFunction,
    estimated_count: int,
    aggregator: KeyAggregator,
) -> DataFrame:
    """Return every occurrence of each duplicate key, along with that key's aggregates.

    ``extract_occurrences`` maps a slice of ``texts`` to a key column followed by the field columns.
    ``estimated_count`` is the approximate total number of occurrences and determines the number of buckets.
    """
    spark = texts.sparkSession
    occurrence_schema = f"key bigint, {aggregator.fields}"
    hot_keys = _detect_hot_keys(texts, extract_occurrences, occurrence_schema)
    hot_keys_broadcast = spark.sparkContext.broadcast(hot_keys)
    num_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimated_count // _BUCKET_ROWS + 1,
    )
    result_schema = to_arrow_schema(
        StructType.fromDDL(f"{aggregator.fields}, {aggregator.learnt}")
    )

    def select_occurrences(batch: pa.RecordBatch, is_hot: bool) -> list[np.ndarray]:
        columns = list(extract_occurrences(batch))
        keys = hot_keys_broadcast.value
        if not len(keys):
            return columns
        mask = (
            keys.take(np.searchsorted(keys, columns[0]), mode="clip") == columns[0]
        ) == is_hot
        return [column[mask] for column in columns]

    def pack_buckets(batch: pa.RecordBatch) -> list:
        columns = select_occurrences(batch, is_hot=False)
        bucket_ids = (columns[0].view(np.uint64) % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        offsets = np.append(starts, len(order))
        return [
            bucket_ids[order[starts]].astype(np.int32),
            *(to_list_array(column[order], offsets) for column in columns),
        ]

    def aggregate_bucket(packed: pa.Table) -> pa.Table:
        unpacked = (
            np.concatenate([chunk.flatten() for chunk in column.chunks])
            for column in packed.columns[1:]
        )
        order, counts = _find_duplicate_indexes(next(unpacked))
        if not len(order):
            return result_schema.empty_table()
        columns = [column[order] for column in unpacked]
        aggregates = aggregator.of_bucket(columns, np.cumsum(counts) - counts)
        return pa.table(
            [*columns, *(np.repeat(column, counts) for column in aggregates)],
            schema=result_schema,
        )

    array_fields = (
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(occurrence_schema)
    )
    bucketed_result = (
        map_arrow_slices(texts, pack_buckets, ", ".join(["bucket int", *array_fields]))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, f"{aggregator.fields}, {aggregator.learnt}")
    )
    if not len(hot_keys):
        return bucketed_result
    hot_rows = map_arrow_slices(
        texts, lambda batch: select_occurrences(batch, is_hot=True), occurrence_schema
    )
    hot_result = lookup(
        hot_rows, aggregator.of_rows(hot_rows), "key", "inner", size=len(hot_keys)
    )
    return bucketed_result.unionByName(hot_result.drop("key"))


def _detect_hot_keys(
    texts: DataFrame, extract_occurrences: BatchFunction, schema: str
) -> np.ndarray:
    sample_fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / get_setting(texts.sparkSession, MIN_SLICE_ROWS_KEY)
    )
    key_counts = (
        map_arrow_slices(
            texts.sample(sample_fraction, seed=0), extract_occurrences, schema
        )
        .groupBy("key")
        .count()
    )
    hot_keys = (
        key_counts.where(F.col("count") >= _SAMPLES_PER_HOT_KEY)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy())


def _find_duplicate_indexes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of duplicate keys in key order, and the occurrence count of each duplicate key."""
    order = np.argsort(keys)
    keys.sort()
    equals_previous = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    is_duplicate = equals_previous[1:] | equals_previous[:-1]
    starts = np.flatnonzero(~equals_previous[:-1][is_duplicate])
    return order[is_duplicate], np.diff(starts, append=is_duplicate.sum())

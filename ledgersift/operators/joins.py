"""Skew-tolerant joins for data in which one account has a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.session import BROADCAST_ROWS_KEY, get_setting
from ledgersift.sources.scratch import Checkpointed

# A key is hot if it has at least this fraction of the sampled rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_SAMPLE_FRACTION = 0.05
_SALT_BUCKETS = 512


def can_broadcast(spark: SparkSession, rows: int) -> bool:
    """Return whether a narrow table with this row count is within the broadcast threshold."""
    return rows <= get_setting(spark, BROADCAST_ROWS_KEY)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    size: int | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a narrow lookup ``table`` with few rows per key.

    The table is broadcast if it is small enough. Otherwise a salted shuffle join spreads the rows
    of each hot key over many salt buckets and replicates that key's table rows to every bucket.

    ``size`` is a known upper bound on the table's row count; without it the table is checkpointed and counted.
    ``skewed_like`` is a DataFrame with the same keys as ``rows`` that is cheaper to sample for hot keys.
    ``how`` is any join type that does not preserve unmatched table rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if size is None:
        checkpointed = Checkpointed(table)
        table = checkpointed.rows
        size = checkpointed.count
    if can_broadcast(rows.sparkSession, size):
        return rows.join(F.broadcast(table), keys, how)

    is_hot = hot_key_condition(rows if skewed_like is None else skewed_like, keys)
    return _salted_join(_with_salt(rows, is_hot), table, keys, is_hot, how)


class IterativeLookupJoin:
    """A repeated inner ``lookup`` of fixed rows against a changing table, e.g. graph edges against iteration state.

    The first time a table is too large to broadcast, the rows are repartitioned, sorted and cached,
    so later joins shuffle only the table. Lost cache partitions are recomputed from ``rows``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, list(keys)
        self._laid_out: DataFrame | None = None

    def __enter__(self) -> IterativeLookupJoin:
        return self

    def __exit__(self, *_) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()

    def join(self, table: DataFrame, size: int) -> DataFrame:
        """Join the rows to a table of at most ``size`` rows."""
        if can_broadcast(self._rows.sparkSession, size):
            return self._rows.join(F.broadcast(table), self._keys)
        if self._laid_out is None:
            salted_keys = [*self._keys, "_lane"]
            partitioned = (
                _with_salt(self._rows, self._is_hot)
                .repartition(*salted_keys)
                .sortWithinPartitions(*salted_keys)
            )
            self._laid_out = partitioned.persist()
            # The planner only knows a cache's partitioning once the cache is materialised.
            self._laid_out.count()
        return _salted_join(self._laid_out, table, self._keys, self._is_hot, "inner")

    @cached_property
    def _is_hot(self) -> Column:
        return hot_key_condition(self._rows, self._keys)


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Detect hot keys by sampling and return a predicate that matches their rows. It is never null."""
    key_hash = F.xxhash64(*keys)
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(round(1 / _HOT_KEY_FRACTION) + 1)
    )
    min_count = max(2, _HOT_KEY_FRACTION * counts.pop(None, 0))
    return key_hash.isin([key for key, count in counts.items() if count >= min_count])


def _with_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Salt hot keys with the input partition ID, which unlike a random salt is stable across task retries."""
    return rows.withColumn(
        "_lane", F.when(is_hot, F.spark_partition_id() % _SALT_BUCKETS).otherwise(0)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], is_hot: Column, how: str
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
    return rows.join(
        table.withColumn("_lane", F.explode(salts)), [*keys, "_lane"], how
    ).drop("_lane")


def with_bloom_match(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``: true for every row whose keys occur in ``build_side``, plus a few false positives.

    The rows are not shuffled. Each build-side key sets three bits of one word in a bounded, broadcast Bloom
    filter, so more keys only raise the false positive rate. The keys must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(
        f"pmod({hash_sql}, {max(1, get_setting(rows.sparkSession, BROADCAST_ROWS_KEY))}) AS _word"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bitmap = (
        build_side.select(word_index, mask.alias("_bits"))
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_bits"))
    )
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return joined.select(
        *rows.columns,
        F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("may_match"),
    )


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``build_side``, to reduce the shuffle of a later exact match."""
    return (
        with_bloom_match(rows, build_side, keys).filter("may_match").drop("may_match")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    middle = len(dfs) // 2
    return (
        union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
        if middle
        else dfs[0]
    )

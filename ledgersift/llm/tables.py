"""Helpers for materializing corpus-sized results and passing input columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.joins import lookup
from ledgersift.session import preferring
from ledgersift.sources.scratch import Staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, **metrics: Column) -> Staged:
    """Write a DataFrame to the shared scratch directory and clean up its shuffle files immediately.

    The shuffle files are as large as the corpus, and Spark would otherwise keep them until the next
    garbage collection.
    """
    with preferring(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return Staged(df, **metrics)


def pack_row(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_row(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``. A result replaces any column of the same name in place."""
    input_names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in input_names}
    columns.update({name: result.alias(name) for name, result in results.items()})
    return packed_df.select(*columns.values())


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the maximum ``text``. Rows with a null ID are all kept.

    Only the IDs are shuffled to detect duplicates, and usually there are none.
    """
    duplicate_ids = Staged(
        docs_df.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if not duplicate_ids.count:
        duplicate_ids.discard()
        return docs_df
    flagged_df = lookup(
        pack_row(docs_df, "doc_id"),
        duplicate_ids.rows,
        "doc_id",
        size=duplicate_ids.count,
    )
    deduplicated_df = (
        flagged_df.filter("count > 1")
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
    )
    return unpack_row(
        flagged_df.filter("count IS NULL")
        .select("row")
        .union(deduplicated_df.select("row"))
    )

"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.decontamination import LeakDetector
from ledgersift.llm.jaccard import JaccardJoin
from ledgersift.llm.mixing import SourceMix, round_robin_weights
from ledgersift.llm.quality import filter_by_quality
from ledgersift.llm.queries import SOURCE_WEIGHTS, read_table
from ledgersift.llm.secret_scan import fit_secret_scanner
from ledgersift.llm.tables import materialize, unpack_row, pack_row


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Null and empty texts are dropped."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of near-duplicate texts, and one row per duplicated ID."""
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that reproduce an item from the ``benchmark`` table in ``sf_dir``."""
    return LeakDetector(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and update its ``n_chars``. No rows are dropped."""
    scanned = fit_secret_scanner(docs).scan(
        pack_row(docs, "text", "source"), path="source"
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(scanned, text=F.col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` in which it is sampled. Null is treated as a separate source."""
    return SourceMix(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs

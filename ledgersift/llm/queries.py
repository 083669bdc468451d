"""Queries that run each text operator with production settings on a full table in a data directory."""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import quality
from ledgersift.llm.decontamination import LeakDetector
from ledgersift.llm.jaccard import JaccardJoin
from ledgersift.llm.license_templates import BASE_TEMPLATES
from ledgersift.llm.licenses import scan_licenses
from ledgersift.llm.mixing import SourceMix, round_robin_weights
from ledgersift.llm.passages import remove_repeated_passages, find_repeated_passages
from ledgersift.llm.secret_scan import fit_secret_scanner
from ledgersift.llm.style_tree import SiteStyleTree
from ledgersift.llm.toxicity import fit_toxicity
from ledgersift.sources import files

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_sql(name: str) -> str:
    """Read a DuckDB reference query from the package's ``sql`` directory."""
    return (package_files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    extracted = SiteStyleTree(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    ).main_texts()
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, maximum coverage and match positions for the three base templates."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start_word"]).alias("first_word"),
        F.array_max(base_matches["start_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule violations and ``kept`` flag."""
    base_rule_names = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster (Jaccard similarity >= 0.8)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, secret count, secret kinds and redacted text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_secret_scanner(docs)
        .scan(docs, path="source")
        .select(
            "doc_id",
            "n_candidates",
            F.size("findings").cast("long").alias("n_secrets"),
            F.array_join(F.array_sort(F.array_distinct("findings.kind")), ",").alias(
                "kinds"
            ),
            "text",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leak count and similarity."""
    detector = LeakDetector(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return detector.marked().select("doc_id", "contaminated", "n_leaks", "similarity")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and report each document's shared passage count."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_passages(docs, find_repeated_passages(docs))
    return deduplicated.select(
        "doc_id", "has_repeat", "n_passages", "removed_words", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    return SourceMix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    ).takings()

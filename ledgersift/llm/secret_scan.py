"""Secret detection: high-recall patterns find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings with Spark ML. Its trees are then shipped to executors with the
scan UDF, so detection, classification and redaction run in a single pass with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.batches import map_arrow_slices, make_slice_udf, readable, share
from ledgersift.llm.secret_candidates import (
    FEATURES,
    Candidate,
    FeatureContext,
    extract_cues,
    find_candidate_spans,
    build_candidate,
)
from ledgersift.llm.secret_starter import SYNTHETIC_WORDS, generate_synthetic_findings
from ledgersift.llm.tables import materialize, unpack_row, pack_row
from ledgersift.sources import files
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tabular import create_local_df

REDACTION = "[REDACTED]"
LABELLED_FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

# Additive smoothing: each cue starts with this many uninformative observations.
_PRIOR_PSEUDOCOUNT = 4

_SCAN_RESULT_SCHEMA = """n_candidates bigint, redacted string,
    findings array<struct<start_char:bigint, end_char:bigint, kind:string, probability:double>>"""


@dataclass(frozen=True)
class ScanSettings:
    """Training and classification settings for the secret scanner.

    The forest is trained on at most ``max_findings`` labelled findings, sampled by hash. The dictionary holds
    the ``dictionary_words`` most frequent words in the full corpus. A path or context word becomes a cue if it
    appears in at least ``min_cue_findings`` findings. A candidate is classified as a secret if its probability
    is at least ``threshold``.
    """

    max_findings: int = 100_000
    starter_lines: int = 8_000
    dictionary_words: int = 50_000
    min_cue_findings: int = 10
    trees: int = 40
    max_depth: int = 10
    threshold: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A random forest as flat node arrays. Leaves point to themselves; ``share`` is a node's fraction of secrets."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def probabilities(self, features: Sequence[Sequence[float]]) -> np.ndarray:
        """Return the predicted probability for each feature vector, averaged across trees."""
        inputs = np.array(features).reshape(-1, len(FEATURES))
        nodes = np.tile(self.roots, (len(inputs), 1))
        for _ in range(self.depth):
            is_above_split = (
                np.take_along_axis(inputs, self.feature[nodes], 1) > self.split[nodes]
            )
            nodes = np.where(is_above_split, self.high[nodes], self.low[nodes])
        return self.share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretScanner:
    """A trained forest, with the dictionary and cue log-odds needed to compute its features."""

    knowledge: FeatureContext
    forest: Forest
    threshold: float

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Redact secrets from each row's full ``text``, and add ``n_candidates`` and the detected ``findings``.

        Each finding has ``start_char`` and ``end_char`` offsets into the original text, ``kind`` and
        ``probability``, but omits the secret value. ``path`` names a column holding the text's file path or
        source; nulls are treated as empty. Texts without findings, including nulls, are unchanged. Duplicate
        rows are preserved, and other columns pass through unless an output column has the same name.
        """
        get_context = share(docs.sparkSession, self.knowledge)
        forest = self.forest
        threshold = self.threshold

        def scan_text(text: str, file_path: str) -> tuple:
            if not (spans := find_candidate_spans(text)):
                return 0, None, []
            features = [
                get_context().features(build_candidate(text, start, end, file_path))
                for start, end, _ in spans
            ]
            scored_spans = zip(spans, forest.probabilities(features).tolist())
            findings = _merge_overlapping_findings(
                [
                    (*span, probability)
                    for span, probability in scored_spans
                    if probability >= threshold
                ]
            )
            offsets = [
                0,
                *(offset for finding in findings for offset in finding[:2]),
                len(text),
            ]
            redacted = REDACTION.join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            return len(spans), redacted if findings else None, findings

        scan_udf = make_slice_udf(
            lambda batch: list(zip(*map(scan_text, *batch.to_pydict().values()))),
            _SCAN_RESULT_SCHEMA,
        )
        path_col = readable(path) if path else F.lit("")
        return unpack_row(
            pack_row(docs, scan_udf(readable(), path_col.alias("path")).alias("scan")),
            text=F.coalesce("scan.redacted", "row.text"),
            n_candidates=F.col("scan.n_candidates"),
            findings=F.col("scan.findings"),
        )


def fit_secret_scanner(
    docs: DataFrame,
    findings: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
) -> SecretScanner:
    """Build the dictionary from all ``docs``, which may be empty, and train the forest on labelled ``findings``.

    ``findings`` must have the columns of ``LABELLED_FINDINGS_SCHEMA``. Rows missing a candidate or label are
    dropped, other nulls are treated as empty strings, and rows are deduplicated. If ``findings`` is omitted,
    synthetic training data is used.
    """
    spark = docs.sparkSession
    common_words = find_common_words(docs, settings.dictionary_words)
    if findings is None:
        findings = create_local_df(
            spark,
            generate_synthetic_findings(
                common_words, settings.starter_lines, settings.seed
            ),
            LABELLED_FINDINGS_SCHEMA,
        )
    valid_findings = findings.select(
        *map(readable, Candidate._fields), F.col("is_secret").cast("int").alias("label")
    )
    valid_findings = (
        valid_findings.filter("candidate != '' AND label IN (0, 1)")
        .distinct()
        .withColumn("lot", F.xxhash64("*"))
    )
    with materialize(
        valid_findings.orderBy("lot").limit(settings.max_findings),
        secrets=F.sum("label"),
    ) as examples:
        if not 0 < (examples.metrics["secrets"] or 0) < examples.count:
            raise ValueError(
                "the labelled findings must hold both secrets and false alarms"
            )
        positive_rate = examples.metrics["secrets"] / examples.count
        context = FeatureContext(
            SYNTHETIC_WORDS.union(common_words),
            _compute_cue_log_odds(examples.rows, positive_rate, settings),
        )
        return SecretScanner(
            context, _fit_forest(examples.rows, context, settings), settings.threshold
        )


def find_common_words(docs: DataFrame, limit: int) -> list[str]:
    """Return the most frequent words of 3 to 20 letters, lowercased. Words that occur only once are excluded."""

    def count_words(batch: pa.RecordBatch) -> list:
        token_counts = pc.value_counts(
            pc.ascii_split_whitespace(batch["text"]).flatten()
        )
        words, counts = token_counts.filter(
            pc.utf8_is_alpha(token_counts.field("values"))
        ).flatten()
        return [pc.utf8_lower(words), counts]

    partial_counts = map_arrow_slices(
        docs.select(readable()), count_words, "word string, count bigint"
    )
    word_counts = (
        partial_counts.filter(F.length("word").between(3, 20))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return (
        word_counts.filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def _candidates(batch: pa.RecordBatch) -> Iterator[Candidate]:
    return map(Candidate, *(batch[name].to_pylist() for name in Candidate._fields))


def _compute_cue_log_odds(
    examples: DataFrame, positive_rate: float, settings: ScanSettings
) -> dict[str, float]:
    """Compute how much each cue shifts the log-odds of a secret. The result has at most a few cues per example."""

    def extract_batch_cues(batch: pa.RecordBatch) -> tuple:
        return batch["label"], [
            sorted(set().union(*extract_cues(candidate).values()))
            for candidate in _candidates(batch)
        ]

    weighted_positives = (
        F.count_if(F.col("label") == 1) / positive_rate + _PRIOR_PSEUDOCOUNT
    )
    weighted_negatives = (
        F.count_if(F.col("label") == 0) / (1 - positive_rate) + _PRIOR_PSEUDOCOUNT
    )
    cue_stats = (
        map_arrow_slices(examples, extract_batch_cues, "label int, cues array<string>")
        .select("label", F.explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(
            F.count("*").alias("seen"),
            F.log(weighted_positives / weighted_negatives).alias("log_odds"),
        )
    )
    return dict(
        cue_stats.filter(F.col("seen") >= settings.min_cue_findings)
        .select("cue", "log_odds")
        .collect()
    )


def _fit_forest(
    examples: DataFrame, context: FeatureContext, settings: ScanSettings
) -> Forest:
    spark = examples.sparkSession
    get_context = share(spark, context)

    def extract_features(batch: pa.RecordBatch) -> tuple:
        return (
            batch["lot"],
            batch["label"],
            [get_context().features(candidate) for candidate in _candidates(batch)],
        )

    with materialize(
        map_arrow_slices(
            examples, extract_features, "lot bigint, label int, features array<double>"
        )
    ) as sample:
        # Spark ML samples per partition, so sort the bounded sample into one partition for reproducibility on any cluster.
        vectors = sample.rows.withColumn("features", array_to_vector("features"))
        training_data = vectors.coalesce(1).sortWithinPartitions("lot")
        classifier = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.max_depth, seed=settings.seed
        )
        model_path = new_scratch_path(spark, "forest")
        classifier.fit(training_data).write().save(model_path)
    return _read_forest(spark, model_path, settings.max_depth)


def _read_forest(spark: SparkSession, model_path: str, depth: int) -> Forest:
    """Load tree nodes from the saved model, the only place where Spark ML exposes their class counts."""
    nodes = (
        spark.read.parquet(files.join(model_path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes.sort(key=lambda node: (node.treeID, node.id))
    columns = defaultdict(list)
    for index, node in enumerate(nodes):
        is_leaf = node.leftChild < 0
        columns["feature"].append(0 if is_leaf else node.split.featureIndex)
        columns["split"].append(
            0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0]
        )
        columns["low"].append(index if is_leaf else index - node.id + node.leftChild)
        columns["high"].append(index if is_leaf else index - node.id + node.rightChild)
        columns["share"].append(node.impurityStats[1] / sum(node.impurityStats))
    roots = np.flatnonzero([node.id == 0 for node in nodes])
    return Forest(
        roots, depth, **{name: np.array(values) for name, values in columns.items()}
    )


def _merge_overlapping_findings(findings: list[tuple]) -> list[tuple]:
    """Merge overlapping findings in a sorted list, keeping the first kind and the maximum probability."""
    merged = findings[:1]
    for start, end, kind, probability in findings[1:]:
        if start < (last := merged[-1])[1]:
            merged[-1] = (
                last[0],
                max(last[1], end),
                last[2],
                max(last[3], probability),
            )
        else:
            merged.append((start, end, kind, probability))
    return merged

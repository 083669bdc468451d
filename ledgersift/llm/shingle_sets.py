"""Compress each document's set of word shingles while preserving its overlap with other documents.

Shingles unique to one document only need to be counted. Shingles that occur in exactly the same
documents are interchangeable, so they collapse into one *token* weighted by their count. Two copies
of a long text then share a single token instead of thousands of shingles, with the same overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import map_arrow_slices
from ledgersift.llm.postings import KeyAggregator, find_duplicate_keys
from ledgersift.llm.words import RaggedHashes, TokenizedTexts, mix64


class _ShingleDocumentStats(KeyAggregator):
    """Aggregate each shingle to its document frequency and a hash of its set of document IDs."""

    fields = "doc_id bigint"
    learnt = "frequency bigint, token bigint"

    def of_bucket(
        self, columns: Sequence[np.ndarray], starts: np.ndarray
    ) -> Sequence[np.ndarray]:
        (doc_ids,) = columns
        return np.diff(starts, append=len(doc_ids)), np.add.reduceat(
            mix64(doc_ids), starts
        )

    def of_rows(self, occurrences: DataFrame) -> DataFrame:
        token = F.bit_xor(F.xxhash64("doc_id"))
        return occurrences.groupBy("key").agg(
            F.count("*").alias("frequency"), token.alias("token")
        )


def count_distinct_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and its distinct shingle count as ``size``."""
    return map_arrow_slices(
        texts_df,
        lambda batch: (batch["doc_id"], _hash_shingles(batch, shingle_words).counts()),
        "doc_id bigint, size bigint",
    )


def find_shared_tokens(
    texts_df: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``token``, with the token's ``weight`` and document ``frequency``."""

    def extract_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles = _hash_shingles(batch, shingle_words)
        return shingles.values, np.repeat(batch["doc_id"].to_numpy(), shingles.counts())

    shared_df = find_duplicate_keys(
        texts_df.filter("doc_id IS NOT NULL"),
        extract_shingles,
        total_shingles,
        _ShingleDocumentStats(),
    )
    return shared_df.groupBy("doc_id", "frequency", "token").agg(
        F.count("*").cast("int").alias("weight")
    )


def _hash_shingles(batch: pa.RecordBatch, shingle_words: int) -> RaggedHashes:
    return (
        TokenizedTexts(batch["text"], spaced=True)
        .hashes.ngrams(shingle_words, keep_short=True)
        .distinct()
    )

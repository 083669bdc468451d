"""Find word k-mers (seeds) shared across documents and match each to its first occurrence in the corpus.

Matching against the first occurrence instead of all pairs keeps the number of matches linear in the
number of seeds, no matter how many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    BatchFunction,
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)
from ledgersift.llm.postings import KeyAggregator, find_duplicate_keys
from ledgersift.llm.words import RaggedHashes, TokenizedTexts, mix64


class _FirstOccurrence(KeyAggregator):
    """Aggregate each seed to its minimum ``doc_id``, its first position in that document, and its maximum ``doc_id``."""

    fields = "doc_id bigint, place int"
    learnt = "source_id bigint, source_place int, last_id bigint"

    def of_bucket(
        self, columns: Sequence[np.ndarray], starts: np.ndarray
    ) -> Sequence[np.ndarray]:
        doc_ids, positions = columns
        source_ids = np.minimum.reduceat(doc_ids, starts)
        in_source = doc_ids == np.repeat(
            source_ids, np.diff(starts, append=len(doc_ids))
        )
        first_positions = np.minimum.reduceat(
            np.where(in_source, positions, positions.max()), starts
        )
        return source_ids, first_positions, np.maximum.reduceat(doc_ids, starts)

    def of_rows(self, occurrences: DataFrame) -> DataFrame:
        first = F.min(F.struct("doc_id", "place"))
        return occurrences.groupBy("key").agg(
            first["doc_id"].alias("source_id"),
            first["place"].alias("source_place"),
            F.max("doc_id").alias("last_id"),
        )


def match_minimizers(
    texts_df: DataFrame, short_k: int, window: int, long_k: int, expected_words: int
) -> DataFrame:
    """Match minimizers: the ``short_k``-mers with the lowest hash among ``window`` consecutive k-mers.

    Identical passages select the same minimizers.
    """

    def extract_seeds(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        kmers = TokenizedTexts(batch["text"], symbols=True).hashes.ngrams(short_k)
        starts = concat_ranges(
            kmers.bounds[:-1], np.maximum(kmers.counts() - window + 1, 0)
        )
        sentinel = np.iinfo(np.int64).min
        window_mins = np.full(len(kmers.values) + window - 1, sentinel)
        window_mins[starts + window - 1] = _sliding_reduce(
            np.minimum, kmers.values, window
        )[starts]
        return _select_seeds(
            batch,
            kmers,
            _sliding_reduce(np.maximum, window_mins, window) == kmers.values,
            long_k,
        )

    return _match_shared_seeds(
        texts_df, extract_seeds, 2 * expected_words // (window + 1), short_k
    )


def match_long_seeds(
    texts_df: DataFrame, short_k: int, window: int, long_k: int, expected_seeds: int
) -> DataFrame:
    """Match every ``long_k``-mer that could be shared, given each text's shared minimizer positions in ``places``.

    A shared ``long_k``-mer spans several windows of ``short_k``-mers, each of which contains a shared minimizer.
    """
    span = long_k - short_k + 1

    def extract_seeds(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        word_hashes = TokenizedTexts(batch["text"], symbols=True).hashes
        short_kmers = word_hashes.ngrams(short_k)
        long_kmers = word_hashes.ngrams(long_k)
        positions, offsets = from_list_array(batch["places"])
        shared_minimizers = pa.array(
            short_kmers.values[
                positions + np.repeat(short_kmers.bounds[:-1], np.diff(offsets))
            ]
        )
        cum_hits = counts_to_offsets(
            pc.is_in(short_kmers.values, shared_minimizers).to_numpy(
                zero_copy_only=False
            )
        )
        starts = concat_ranges(short_kmers.bounds[:-1], long_kmers.counts())
        return _select_seeds(
            batch,
            long_kmers,
            cum_hits[starts + span] - cum_hits[starts] >= span // window,
            long_k,
        )

    return _match_shared_seeds(texts_df, extract_seeds, expected_seeds, long_k)


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    num_windows = max(len(values) - window + 1, 0)
    return reduce(
        ufunc, (values[shift : shift + num_windows] for shift in range(window))
    )


def _select_seeds(
    batch: pa.RecordBatch, kmers: RaggedHashes, is_seed: np.ndarray, block_size: int
) -> Sequence[np.ndarray]:
    """Return the key, document ID and position of each selected seed.

    Periodic text repeats a seed at nearly every word. Within each block of ``block_size`` words, the
    first and last occurrences span all the others, so only those two are emitted.
    """
    indexes = np.flatnonzero(is_seed)
    keys, (rows, positions) = kmers.values[indexes], kmers.locate(indexes)
    block_keys = keys + mix64(indexes - positions % block_size)
    order = np.argsort(block_keys, kind="stable")
    starts = find_run_starts(block_keys[order])
    is_selected = np.zeros(len(keys), bool)
    is_selected[order[starts]] = is_selected[order[starts - 1]] = True
    return (
        keys[is_selected],
        batch["doc_id"].to_numpy()[rows[is_selected]],
        positions[is_selected].astype(np.int32),
    )


def _match_shared_seeds(
    texts_df: DataFrame, extract_seeds: BatchFunction, expected_seeds: int, length: int
) -> DataFrame:
    """Match each seed that occurs in multiple documents to its first occurrence.

    Returns ``doc_id``, ``place``, ``source_id``, ``source_place`` and ``length``, including rows for the
    source document itself.
    """
    matches_df = find_duplicate_keys(
        texts_df, extract_seeds, expected_seeds, _FirstOccurrence()
    )
    return (
        matches_df.filter("source_id != last_id")
        .drop("last_id")
        .withColumn("length", F.lit(length))
    )

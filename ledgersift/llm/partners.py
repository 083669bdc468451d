"""Find a source for each seed not covered by a passage, searching all earlier documents that contain it.

Each seed occurrence carries its surrounding words as context. An alignment starts and ends with a matching
n-gram, and for a passage both cannot fit in a window one word shorter than the minimum passage length. A seed
can therefore skip the n-gram lookups in its densest window, so occurrences of a frequent line are compared only
if they also share nearby text. This pruning does not affect results. Hot seeds are split into tiles to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import map_arrow_slices, concat_ranges, find_run_starts
from ledgersift.llm.chaining import align_chain
from ledgersift.llm.tables import materialize
from ledgersift.llm.words import TokenizedTexts
from ledgersift.operators.joins import lookup
from ledgersift.session import MIN_SLICE_ROWS_KEY, get_setting
from ledgersift.sources.scratch import Staged

_TILE_ROWS = 8_000
_NGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Padding for context positions outside the source and query texts. The values must differ so padding never matches.
_NO_WORD, _NO_COPIED_WORD = 0, 1


class SearchSettings(NamedTuple):
    """Seeds are aligned within ``margin`` words on each side. A match must span at least ``min_words`` words."""

    seed_words: int
    margin: int
    min_words: int
    edit_cost: float
    drop: float


def rematch_uncovered_seeds(
    texts: DataFrame, matches: DataFrame, passages: DataFrame, settings: SearchSettings
) -> Staged:
    """Rematch each seed outside ``passages`` to the earliest occurrence whose alignment is long enough for a passage."""
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("spans")
    )
    is_covered = "coalesce(exists(spans, span -> span.start_word <= place AND place + length <= span.end_word), false)"
    occurrences = matches.join(spans, "doc_id", "left").selectExpr(
        "doc_id",
        "place",
        "xxhash64(source_id, source_place) AS seed",
        f"doc_id != source_id AND NOT {is_covered} AS is_open",
    )
    tile_rows = min(_TILE_ROWS, get_setting(texts.sparkSession, MIN_SLICE_ROWS_KEY))
    with materialize(occurrences) as flagged:
        seed_stats = flagged.rows.groupBy("seed").agg(
            F.count("*").alias("holders"),
            F.ceil(F.count("*") / tile_rows).alias("tiles"),
            F.expr("max(if(is_open, doc_id, NULL)) AS last_open"),
        )
        with materialize(
            seed_stats.filter("last_open IS NOT NULL"),
            dealt=F.expr("sum(holders * tiles)"),
        ) as uncovered:
            candidates = lookup(
                flagged.rows, uncovered.rows, "seed", "inner", size=uncovered.count
            ).filter("doc_id <= last_open")
            num_buckets = (uncovered.metrics["dealt"] or 0) // _TILE_ROWS + 1
            cell_matches = (
                _assign_tile_pairs(_extract_seed_contexts(texts, candidates, settings))
                .withColumn("bucket", F.pmod("cell", F.lit(num_buckets)))
                .groupBy("bucket")
                .applyInArrow(
                    lambda table: _match_seeds_in_cells(table, settings),
                    "doc_id bigint, place int, source_id bigint, source_place int",
                )
            )
            earliest = cell_matches.groupBy("doc_id", "place").agg(
                F.min(F.struct("source_id", "source_place")).alias("first")
            )
            return materialize(
                earliest.select(
                    "doc_id",
                    "place",
                    "first.*",
                    F.lit(settings.seed_words).alias("length"),
                )
            )


def _extract_seed_contexts(
    texts: DataFrame, occurrences: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return each seed occurrence with its ``context``, the packed hashes of the seed and its surrounding words."""

    def extract_contexts(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"], symbols=True).hashes
        positions, *passthrough = batch["held"].flatten().flatten()
        rows = np.repeat(
            np.arange(len(batch)), batch["held"].value_lengths().to_numpy()
        )
        starts = words.bounds[rows, None]
        ends = words.bounds[rows + 1, None]
        indexes = (
            starts
            + positions.to_numpy()[:, None]
            + np.arange(-settings.margin, settings.seed_words + settings.margin)
        )
        contexts = words.values.astype(np.int32).take(indexes, mode="clip")
        contexts[(indexes < starts) | (indexes >= ends)] = _NO_WORD
        return [
            batch["doc_id"].take(rows),
            positions,
            *passthrough,
            [context.tobytes() for context in contexts],
        ]

    doc_seeds = occurrences.groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "seed", "tiles", "is_open")).alias("held")
    )
    schema = "doc_id bigint, place int, seed bigint, tiles bigint, is_open boolean, context binary"
    return map_arrow_slices(
        texts.select("doc_id", "text").join(doc_seeds, "doc_id"),
        extract_contexts,
        schema,
    )


def _assign_tile_pairs(contexts: DataFrame) -> DataFrame:
    """Replicate occurrences across tile pairs (cells), so that any two occurrences of a seed share a ``cell``."""
    own_tile = F.pmod(F.xxhash64("doc_id", "place"), "tiles")
    cell = F.xxhash64(
        "seed", F.least(own_tile, "other"), F.greatest(own_tile, "other")
    ).alias("cell")
    replicated = contexts.withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
    return replicated.select(cell, "doc_id", "place", "is_open", "context")


def _match_seeds_in_cells(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Match each uncovered seed to the earliest occurrence in its cell whose alignment is long enough for a passage.

    ``table`` must contain complete cells.
    """
    table = table.sort_by([(name, "ascending") for name in ("cell", "doc_id", "place")])
    cells, doc_ids, positions, is_uncovered = (
        table[name].to_numpy() for name in ("cell", "doc_id", "place", "is_open")
    )
    contexts = table["context"].to_pylist()
    first_seen = {}
    is_first = np.array(
        [
            first_seen.setdefault(key, row) == row
            for row, key in enumerate(zip(cells.tolist(), contexts))
        ]
    )
    words = np.frombuffer(b"".join(contexts), np.int32).reshape(len(table), -1)

    # An alignment includes an edit only if at least this many matching words follow it.
    ngram_size = min(int(settings.edit_cost), settings.seed_words)
    postings, starts, counts = _index_earlier_ngrams(
        cells, words, ngram_size, settings.margin
    )
    counts = _mask_densest_window(counts, settings.min_words - ngram_size)

    def iter_sources(row: int) -> Iterator[int]:
        query = np.where(words[row] == _NO_WORD, _NO_COPIED_WORD, words[row])
        seed = [(settings.margin, settings.margin, settings.seed_words)]
        for candidates in _merge_sorted_ranges(postings, starts[row], counts[row]):
            if len(
                candidates := candidates[
                    is_first[candidates] & (doc_ids[candidates] < doc_ids[row])
                ]
            ):
                for candidate in candidates[
                    _alignment_upper_bounds(query, words[candidates], settings)
                    >= settings.min_words
                ]:
                    alignment = next(
                        align_chain(
                            seed,
                            query.tolist(),
                            words[candidate].tolist(),
                            settings.edit_cost,
                            settings.drop,
                        )
                    )
                    if alignment.end - alignment.start >= settings.min_words:
                        yield candidate

    rows = np.flatnonzero(is_uncovered & counts.any(axis=1))
    source_rows = np.array([next(iter_sources(row), -1) for row in rows], np.int64)
    rows, source_rows = rows[source_rows >= 0], source_rows[source_rows >= 0]
    columns = [
        doc_ids[rows],
        positions[rows],
        doc_ids[source_rows],
        positions[source_rows],
    ]
    return pa.table(columns, ["doc_id", "place", "source_id", "source_place"])


def _index_earlier_ngrams(
    cells: np.ndarray, words: np.ndarray, ngram_size: int, margin: int
) -> tuple[np.ndarray, ...]:
    """Build an inverted index of n-grams, keyed by n-gram, cell and side of the seed.

    Returns a flat postings array of rows and, per row and n-gram, the offset and count of its earlier occurrences.
    """
    num_ngrams = words.shape[1] - ngram_size + 1
    keys = cells[:, None] + (np.arange(num_ngrams) < margin) * _NGRAM_HASH_MULTIPLIER
    for shift in range(ngram_size):
        keys += words[:, shift : shift + num_ngrams]
        keys *= _NGRAM_HASH_MULTIPLIER
    indexes = np.flatnonzero(
        (words[:, :num_ngrams] != _NO_WORD) & (words[:, ngram_size - 1 :] != _NO_WORD)
    )
    # Pack each index into its key's low bits so one plain sort is enough. Hash collisions only add candidates.
    index_bits = keys.size.bit_length()
    packed = np.sort(keys.ravel()[indexes] >> index_bits << index_bits | indexes)
    indexes = packed & ((1 << index_bits) - 1)
    run_starts = find_run_starts(packed >> index_bits)
    run_starts = np.repeat(run_starts, np.diff(run_starts, append=len(packed)))
    repeats = np.flatnonzero(run_starts != np.arange(len(packed)))
    starts, counts = np.zeros((2, keys.size), np.int32)
    starts[indexes[repeats]], counts[indexes[repeats]] = (
        run_starts[repeats],
        repeats - run_starts[repeats],
    )
    return indexes // num_ngrams, starts.reshape(keys.shape), counts.reshape(keys.shape)


def _mask_densest_window(counts: np.ndarray, window_size: int) -> np.ndarray:
    """Zero out the ``window_size`` consecutive counts with the largest sum in each row."""
    prefix_sums = np.pad(counts, ((0, 0), (1, 0))).cumsum(axis=1)
    start = (
        prefix_sums[:, window_size:]
        - prefix_sums[:, : prefix_sums.shape[1] - window_size]
    ).argmax(axis=1)[:, None]
    positions = np.arange(counts.shape[1])
    return counts * ((positions < start) | (positions >= start + window_size))


def _merge_sorted_ranges(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Lazily merge sorted ranges of ``values`` in growing batches, so that an early exit reads little data."""
    last_yielded, depth = -1, 64
    while (is_longer := counts > depth).any():
        heads = values[concat_ranges(starts, np.minimum(counts, depth))]
        limit = values[starts[is_longer] + depth - 1].min()
        yield np.unique(heads[(heads > last_yielded) & (heads <= limit)])
        last_yielded, depth = limit, depth * 16
    all_values = values[concat_ranges(starts, counts)]
    yield np.unique(all_values[all_values > last_yielded])


def _alignment_upper_bounds(
    query: np.ndarray, sources: np.ndarray, settings: SearchSettings
) -> np.ndarray:
    """Return an upper bound on the alignment length per source, assuming every shared word is in position."""
    slots = np.zeros(1 << 16, np.min_scalar_type(len(query)))
    slots[query.astype(np.uint16)] = np.arange(1, len(query) + 1)
    word_scores = np.full((len(sources), len(query) + 1), 1.0 - settings.edit_cost)
    word_scores[np.arange(len(sources))[:, None], slots[sources.astype(np.uint16)]] = 1
    query_slots = slots[query.astype(np.uint16)]
    lengths = np.zeros(len(sources), np.int64)
    for side in (query_slots[: settings.margin][::-1], query_slots[settings.margin :]):
        scores = word_scores[:, side].cumsum(axis=1)
        lengths += (scores.argmax(axis=1) + 1) * (scores.max(axis=1) > 0)
    return lengths

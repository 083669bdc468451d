"""Detect benchmark contamination in documents using SimHash and multi-index hashing (Norouzi et al., 2012).

1. Compute 64-bit SimHashes over the weighted shingles of every item and every item-length document window.
2. Split fingerprints into blocks. Two fingerprints within the Hamming radius must nearly match in at least one
   block, so an equi-join on the blocks, with nearby values enumerated on the item side, finds all such pairs.
3. Verify candidates by exact weighted Jaccard similarity of their shingles, or by the item's containment in the window.

There is one window per word position and item length, far too many to fingerprint. Step 1 therefore prunes
windows that contain too few benchmark shingles to pass step 3, which does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    from_list_array,
    map_arrow_slices,
    counts_to_offsets,
    make_slice_udf,
    concat_ranges,
    readable,
    share,
    to_list_array,
)
from ledgersift.llm.simhash import (
    ShingleWeights,
    Vocabulary,
    containment_scores,
    compute_simhashes,
    weighted_jaccard_scores,
)
from ledgersift.llm.tables import materialize, unpack_row, pack_row
from ledgersift.llm.words import TokenizedTexts
from ledgersift.operators.joins import lookup, union_all
from ledgersift.sources.scratch import Staged

_BLOCKS, _BLOCK_BITS = 4, 16

# Only shingles in more than 1/512 of the items get a lower weight, which bounds the weight table
# at 512 times the mean item length.
_MAX_WEIGHT = 10

_SPANS_SCHEMA = """doc_id bigint, text_key bigint, length int, shingles array<bigint>,
    fingerprints array<bigint>, start_chars array<bigint>, end_chars array<bigint>"""

_WeightsProvider = Callable[[], ShingleWeights]


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds and shard size for leak detection.

    A window matches an item if their fingerprints are within Hamming distance ``radius`` and either their
    similarity is at least ``min_similarity`` or the window contains at least ``min_containment`` of the item's
    weight, regardless of its other content. Verbatim copies always match. The default thresholds accept about
    one changed word in eleven, or an excerpt covering three quarters of the item.

    With equal weights, a single fingerprint misses one in six such windows, so ``draws`` independent
    fingerprints are computed and any of them may match. Theoretical recall with two is 97%, or 99.9% at a
    containment of 0.8.

    Executors hold about ``shard_shingles`` benchmark shingles at a time; larger benchmarks need multiple scans.
    """

    shingle_words: int = 3
    min_similarity: float = 0.7
    radius: int = 19
    draws: int = 2
    shard_shingles: int = 2_000_000
    min_containment: float = 0.7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "shingles need a word, the radius cannot be negative, and similarities lie in (0, 1]"
            )
        if not 0 < self.min_containment <= 1:
            raise ValueError(
                "the share of an item that a window must hold lies in (0, 1]"
            )
        if self.draws < 1:
            raise ValueError("a window needs at least one fingerprint")


class LeakDetector:
    """Find document passages that match items in a benchmark table of ``item_id`` and ``text``.

    Matching ignores case, whitespace and punctuation. Shingles are IDF-weighted, so boilerplate shared by
    all items does not count as a leak. Items with the same words are deduplicated, keeping the smallest ID.
    On either side, text that is null, empty or shorter than a shingle never matches. Each document row is
    evaluated on its own text regardless of ``doc_id``, so duplicate rows are preserved.
    Either table may be empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        settings: LeakSettings = LeakSettings(),
    ) -> None:
        self._docs = docs
        texts_df = docs.select(F.col("doc_id").cast("long"), _text_key(), readable())
        with materialize(
            _deduplicate_items(benchmark, settings.shingle_words),
            shingles=F.sum("length"),
        ) as items:
            get_weights = share(docs.sparkSession, _compute_idf_weights(items))
            n_shards = math.ceil(
                (items.metrics["shingles"] or 1) / settings.shard_shingles
            )
            indexed_items = materialize(
                _add_fingerprints(items.rows, get_weights, settings.draws)
            )
        span_dfs = [
            _build_candidate_spans(
                texts_df,
                indexed_items.rows.filter(F.pmod("item", F.lit(n_shards)) == shard),
                get_weights,
                settings,
            )
            for shard in range(n_shards)
        ]
        with indexed_items, materialize(
            union_all(span_dfs).withColumn("stretch", F.monotonically_increasing_id())
        ) as spans:
            candidates_df = _match_within_hamming_radius(
                spans.rows, indexed_items.rows, settings
            )
            pairs_df = candidates_df.join(spans.rows, "stretch").join(
                indexed_items.rows.drop("length"), "item"
            )
            self._matches = materialize(_verified(pairs_df, get_weights, settings))

    def passages(self) -> DataFrame:
        """Return the character offsets and ``similarity`` of the best window per ``doc_id`` and matched ``item_id``."""
        return self._matches.rows.select(
            "doc_id", "item_id", "start_char", "end_char", "similarity"
        )

    def marked(self) -> DataFrame:
        """Return all rows with ``contaminated``, ``n_leaks`` and the maximum ``similarity`` (0 if unmatched).

        Existing columns with these names are overwritten.
        """
        aggregations = F.count("*").alias("leaks"), F.max("similarity").alias("best")
        leak_stats_df = self._matches.rows.groupBy("text_key").agg(*aggregations)
        return unpack_row(
            lookup(
                pack_row(self._docs, _text_key()),
                leak_stats_df,
                "text_key",
                size=self._matches.count,
            ),
            contaminated=F.col("leaks").isNotNull(),
            n_leaks=F.coalesce("leaks", F.lit(0)),
            similarity=F.coalesce("best", F.lit(0.0)),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        matched_keys_df = self._matches.rows.select("text_key").distinct()
        return unpack_row(
            lookup(
                pack_row(self._docs, _text_key()),
                matched_keys_df,
                "text_key",
                "left_anti",
                size=self._matches.count,
            )
        )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _deduplicate_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(batch: pa.RecordBatch) -> list:
        return [
            to_list_array(*TokenizedTexts(batch["text"]).hashes.ngrams(shingle_words))
        ]

    shingles = make_slice_udf(hash_shingles, "shingles array<bigint>")(readable())[
        "shingles"
    ]
    return (
        benchmark.select("item_id", shingles.alias("item_shingles"))
        .groupBy("item_shingles")
        .agg(
            F.min("item_id").alias("item_id"),
            F.max(F.size("item_shingles")).alias("length"),
        )
        .filter("length > 0")
        .withColumn("item", F.xxhash64("item_shingles"))
    )


def _compute_idf_weights(items: Staged) -> ShingleWeights:
    """Weight each shingle by ``1 + floor(log2(item count / items containing it))``, capped at ``_MAX_WEIGHT``."""
    default_weight = min(_MAX_WEIGHT, max(1, items.count.bit_length()))
    common_shingles = (
        items.rows.select(F.explode(F.array_distinct("item_shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.length(F.bin(F.floor(F.lit(items.count) / F.count("*")))).alias("weight")
        )
        .filter(F.col("weight") < default_weight)
        .toArrow()
        .sort_by("shingle")
    )
    return ShingleWeights(
        common_shingles["shingle"].to_numpy(),
        common_shingles["weight"].to_numpy(),
        default_weight,
    )


def _add_fingerprints(
    items_df: DataFrame, get_weights: _WeightsProvider, n_fingerprints: int
) -> DataFrame:
    @F.arrow_udf("item_fingerprints array<bigint>, weight bigint")
    def fingerprint_items(column: pa.Array) -> pa.Array:
        shingles, offsets = from_list_array(column)
        weights = get_weights().of(shingles)
        fingerprints = to_list_array(
            compute_simhashes(
                shingles, weights, offsets[:-1], offsets[1:], n_fingerprints
            ),
            np.arange(len(offsets)) * n_fingerprints,
        )
        return pa.StructArray.from_arrays(
            [fingerprints, np.diff(counts_to_offsets(weights)[offsets])],
            ["item_fingerprints", "weight"],
        )

    return items_df.withColumn("measures", fingerprint_items("item_shingles")).select(
        *items_df.columns, "measures.*"
    )


def _build_candidate_spans(
    texts_df: DataFrame,
    items_df: DataFrame,
    get_weights: _WeightsProvider,
    settings: LeakSettings,
) -> DataFrame:
    """Return spans of consecutive equal-length windows, with their shingles and per-window fingerprints."""
    min_weight = F.greatest(
        F.floor(
            F.min("weight") * min(settings.min_similarity, settings.min_containment)
        ),
        F.lit(1),
    )
    item_shingles_df = items_df.select(
        "length", F.explode("item_shingles").alias("shingle")
    ).distinct()
    vocabulary_df = item_shingles_df.join(
        items_df.groupBy("length").agg(min_weight.alias("needed")), "length"
    )
    vocabulary_table = vocabulary_df.select("shingle", "length", "needed").toArrow()
    get_vocabulary = share(
        texts_df.sparkSession,
        Vocabulary.of(*(column.to_numpy() for column in vocabulary_table.columns)),
    )

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        shingles = words.hashes.ngrams(settings.shingle_words)
        item_lengths, first_window, last_window = get_vocabulary().stretches(
            shingles, get_weights()
        )
        row_indices, first_word = shingles.locate(first_window)
        window_sizes = np.minimum(item_lengths, shingles.counts()[row_indices])
        window_counts = last_window - first_window + 1
        span_sizes = window_counts + window_sizes - 1
        span_shingles = shingles.values[concat_ranges(first_window, span_sizes)]
        window_starts = concat_ranges(counts_to_offsets(span_sizes)[:-1], window_counts)
        start_words = concat_ranges(
            words.hashes.bounds[row_indices] + first_word, window_counts
        )
        window_sizes = np.repeat(window_sizes, window_counts)
        fingerprints = compute_simhashes(
            span_shingles,
            get_weights().of(span_shingles),
            window_starts,
            window_starts + window_sizes,
            settings.draws,
        )
        window_columns = (
            to_list_array(
                fingerprints, counts_to_offsets(window_counts * settings.draws)
            ),
            to_list_array(
                words.start_chars(start_words), counts_to_offsets(window_counts)
            ),
            to_list_array(
                words.end_chars(
                    start_words + window_sizes + settings.shingle_words - 2
                ),
                counts_to_offsets(window_counts),
            ),
        )
        span_columns = (
            batch["doc_id"].take(row_indices),
            batch["text_key"].take(row_indices),
            item_lengths,
        )
        return [
            *span_columns,
            to_list_array(span_shingles, counts_to_offsets(span_sizes)),
            *window_columns,
        ]

    return map_arrow_slices(texts_df, scan_batch, _SPANS_SCHEMA)


def _match_within_hamming_radius(
    spans_df: DataFrame, items_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    """For each span and item of matching length, list the ``windows`` within the Hamming radius of the item."""
    radius = settings.radius
    n_fingerprints = settings.draws

    def explode_blocks(fingerprint_col: str) -> Column:
        values = (
            F.pmod(
                F.shiftright(fingerprint_col, b * _BLOCK_BITS), F.lit(1 << _BLOCK_BITS)
            )
            for b in range(_BLOCKS)
        )
        return F.posexplode(F.array(*values)).alias("block", "value")

    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    index_df = (
        items_df.select(
            "item",
            "length",
            F.posexplode("item_fingerprints").alias("draw", "fingerprint"),
        )
        .select("*", explode_blocks("fingerprint"))
        .withColumn(
            "flip", F.expr(f"explode(array({', '.join(map(str, flip_masks))}))")
        )
        .withColumn("value", F.expr("value ^ flip"))
    )
    windows_df = spans_df.select(
        "stretch", "length", F.posexplode("fingerprints").alias("place", "own")
    ).selectExpr(
        "stretch",
        "length",
        "own",
        f"place div {n_fingerprints} AS window",
        f"place % {n_fingerprints} AS draw",
    )
    # Deduplicate probes so a passage repeated across many documents is looked up once. Without the merge hint,
    # Spark would broadcast the index: it estimates it to be as small as the items, despite thousands of rows per item.
    probes_df = (
        windows_df.select("length", "draw", "own")
        .distinct()
        .select("*", explode_blocks("own"))
    )
    neighbors_df = (
        probes_df.join(index_df.hint("merge"), ["length", "draw", "block", "value"])
        .filter(F.expr("bit_count(own ^ fingerprint)") <= radius)
        .select("length", "draw", "own", "item")
        .distinct()
    )
    candidates_df = lookup(windows_df, neighbors_df, ["length", "draw", "own"], "inner")
    return candidates_df.groupBy("stretch", "item").agg(
        F.sort_array(F.collect_set("window")).alias("windows")
    )


def _verified(
    pairs_df: DataFrame, get_weights: _WeightsProvider, settings: LeakSettings
) -> DataFrame:
    """Verify candidates and keep the most similar matching window per text and item, preferring the earliest on ties."""
    key_columns = ["doc_id", "text_key", "item", "item_id"]

    def verify_batch(batch: pa.RecordBatch) -> list:
        best_windows, best_scores = [], []
        for row in zip(batch["shingles"], batch["item_shingles"], batch["windows"]):
            span_shingles, item_shingles, windows = (
                list_scalar.values.to_numpy() for list_scalar in row
            )
            scores = weighted_jaccard_scores(
                span_shingles, item_shingles, get_weights()
            )[windows]
            if scores.max() < settings.min_similarity:
                scores *= (
                    containment_scores(span_shingles, item_shingles, get_weights())[
                        windows
                    ]
                    >= settings.min_containment
                )
            best_windows.append(windows[scores.argmax()])
            best_scores.append(scores.max())
        position_arrays = (
            from_list_array(batch[name]) for name in ("start_chars", "end_chars")
        )
        return [
            *batch.select(key_columns).columns,
            *(
                positions[offsets[:-1] + best_windows]
                for positions, offsets in position_arrays
            ),
            best_scores,
        ]

    key_schema = pairs_df.select(key_columns).schema.toNullable().toDDL()
    schema = f"{key_schema}, start_char bigint, end_char bigint, similarity double"
    input_df = pairs_df.select(
        *key_columns, "shingles", "item_shingles", "windows", "start_chars", "end_chars"
    )
    best_match = F.expr(
        "max_by(struct(start_char, end_char, similarity), struct(similarity, -start_char)) AS best"
    )
    matches_df = map_arrow_slices(input_df, verify_batch, schema).filter(
        "similarity > 0"
    )
    return (
        matches_df.groupBy(key_columns).agg(best_match).select(*key_columns, "best.*")
    )

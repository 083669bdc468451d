"""Substring deduplication: find passages that are exact or near duplicates of text in an earlier document.

1. *Seed.* Match short k-mers to their first occurrence. Where these matches are dense, also match
   passage-length k-mers, so that an exact duplicate is not masked by earlier documents that contain
   only fragments of it.
2. *Chain.* Merge each document pair's matches along their diagonals and chain them in order, with gap penalties.
3. *Align.* Align each chain word by word against the source blocks it overlaps.
4. *Rematch.* The first document containing a seed may have only part of an edited passage. Match each seed
   not covered by a passage against all documents containing it, then chain and align the new matches.

Chains and alignments are grouped by the later document, so group size is bounded by a single text. A source
copied by many documents is tokenized once, and its blocks are joined to those documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    from_list_array,
    map_arrow_slices,
    counts_to_offsets,
    concat_ranges,
    readable,
    to_list_array,
    to_tuple_lists,
)
from ledgersift.llm.chaining import (
    Anchor,
    align_chain,
    extract_chains,
    select_minimal_cover,
)
from ledgersift.llm.partners import SearchSettings, rematch_uncovered_seeds
from ledgersift.llm.seeds import match_long_seeds, match_minimizers
from ledgersift.llm.tables import (
    deduplicate_by_doc_id,
    materialize,
    unpack_row,
    pack_row,
)
from ledgersift.llm.words import TokenizedTexts
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import Staged

_BLOCK_WORDS = 64
_BYTES_PER_WORD = 6

_CHAINS_SCHEMA = """doc_id bigint, source_id bigint, first_block int, last_block int,
    anchors array<struct<x:int, y:int, length:int>>"""
_PASSAGES_SCHEMA = """doc_id bigint, start_word bigint, end_word bigint, source_id bigint, source_start_word bigint,
    source_end_word bigint, edits bigint, start_char bigint, end_char bigint"""


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A passage has at least ``min_words`` words and fewer than one edit per ``edit_cost`` words.

    Seeds are k-mers of ``seed_words`` words, one per window of ``seed_window`` consecutive k-mers. A chain is
    penalized ``gap_cost`` per skipped word and is aligned directly if its seeds cover ``min_chain_words``.
    Seeds of shorter chains are checked individually, within ``min_words`` on either side. An alignment
    stops once it accumulates ``burst_edits`` more edits than the intervening matches offset.
    """

    min_words: int = 50
    edit_cost: float = 5.0
    burst_edits: int = 6
    seed_words: int = 6
    seed_window: int = 8
    gap_cost: float = 0.05
    min_chain_words: int = 10

    def __post_init__(self) -> None:
        if self.min_words < max(
            self.seed_words + self.seed_window - 1, self.min_chain_words
        ):
            raise ValueError(
                "the shortest passage must hold a window of seeds and the shortest chain"
            )
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.edit_cost <= 1
            or self.gap_cost <= 0
        ):
            raise ValueError(
                "seeds need a size, gaps a cost, and an edit must cost more than a word gains"
            )

    @property
    def drop(self) -> float:
        """X-drop threshold: how far an alignment's score may fall below its best score."""
        return self.burst_edits * (self.edit_cost - 1)


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage that a document shares with a document of lower ``doc_id`` (its ``source_id``).

    Every exact duplicate of at least ``min_words`` words is covered; a near duplicate requires a seed selected
    in both texts. Matching ignores case, whitespace and punctuation attached to words. Standalone symbols count
    as words, so a passage's word count is never lower than its whitespace-delimited count.

    Ranges are zero-based and end-exclusive, and ``end_char`` points to the start of the next word. Passages in
    one document may overlap. Repetition within a single document is not reported. Null texts, empty texts and
    rows with a null ``doc_id`` produce no passages. Rows are deduplicated by ``doc_id``, keeping the maximum
    text. Other columns are ignored.
    """
    texts = (
        deduplicate_by_doc_id(docs)
        .select(F.col("doc_id").cast("long"), readable())
        .filter("doc_id IS NOT NULL")
    )
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    k = settings.seed_words
    window = settings.seed_window
    with materialize(
        match_minimizers(texts, k, window, settings.min_words, estimated_words)
    ) as short_matches:
        seed_positions = short_matches.rows.groupBy("doc_id").agg(
            F.collect_list("place").alias("places")
        )
        candidate_docs = materialize(texts.join(seed_positions, "doc_id"))
        long_matches = match_long_seeds(
            candidate_docs.rows,
            k,
            window,
            settings.min_words,
            short_matches.count * (window + 1) // 2,
        )
        search_settings = SearchSettings(
            k, settings.min_words, settings.min_words, settings.edit_cost, settings.drop
        )
        with (
            candidate_docs,
            _build_passages(
                candidate_docs.rows,
                short_matches.rows.unionByName(long_matches),
                settings,
            ) as first_pass,
            rematch_uncovered_seeds(
                candidate_docs.rows,
                short_matches.rows,
                first_pass.rows,
                search_settings,
            ) as rematches,
        ):
            rematched_ids = rematches.rows.select(
                F.explode(F.array("doc_id", "source_id")).alias("doc_id")
            ).distinct()
            rematched_docs = lookup(
                candidate_docs.rows,
                rematched_ids,
                "doc_id",
                "left_semi",
                size=2 * rematches.count,
            )
            # These matches are already known to fall within a passage, so align even single-seed chains.
            with _build_passages(
                rematched_docs, rematches.rows, replace(settings, min_chain_words=k)
            ) as second_pass:
                return materialize(
                    first_pass.rows.union(second_pass.rows).distinct()
                ).rows


def remove_repeated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove duplicate passages from each document's ``text``, keeping only the first occurrence.

    Adds ``removed_words``, ``n_passages`` (as duplicate or source) and ``has_repeat``, overwriting existing
    columns with those names. Texts without passages, including nulls, are unchanged, and a full duplicate
    becomes empty. Rows are deduplicated by ``doc_id``, keeping the row that ``find_repeated_passages`` searched.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start_word", "end_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_ends = {
        unit: F.coalesce(F.max(f"end_{unit}").over(preceding_window), F.lit(0))
        for unit in ("word", "char")
    }
    removals = (
        passages.withColumns(previous_ends)
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(if(char < start_char, struct(char, start_char), NULL))) AS pieces"
            ),
            F.max("end_char").alias("tail"),
            F.expr(
                "sum(greatest(0, end_word - greatest(start_word, word))) AS removed"
            ),
            F.count("*").alias("as_copy"),
        )
    )
    source_counts = passages.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.count("*").alias("as_source")
    )
    packed_docs = pack_row(deduplicate_by_doc_id(docs), F.col("doc_id").cast("long"))
    text = F.col("row.text")
    retained_segments = F.transform(
        "pieces",
        lambda span: F.substr(
            text, span["char"] + 1, span["start_char"] - span["char"]
        ),
    )
    n_passages = F.expr("coalesce(as_copy, 0) + coalesce(as_source, 0)")
    return unpack_row(
        packed_docs.join(removals, "doc_id", "left").join(
            source_counts, "doc_id", "left"
        ),
        text=F.coalesce(
            F.concat(
                F.array_join(retained_segments, ""), F.substr(text, F.col("tail") + 1)
            ),
            text,
        ),
        removed_words=F.coalesce("removed", F.lit(0)),
        n_passages=n_passages,
        has_repeat=n_passages > 0,
    )


def _build_passages(
    texts: DataFrame, matches: DataFrame, settings: PassageSettings
) -> Staged:
    chains = materialize(_chain_anchors(_merge_matches_into_anchors(matches), settings))
    with chains, materialize(_hash_source_blocks(texts, chains.rows)) as blocks:
        return materialize(_align_chains(texts, chains.rows, blocks.rows, settings))


def _merge_matches_into_anchors(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches on a diagonal into anchors, and collect them per document pair."""
    diagonal_keys = ["doc_id", "source_id", "diagonal"]
    # Seeds starting within one seed length always overlap, so pre-aggregate them to reduce the rows to sort.
    runs = (
        matches.filter("doc_id != source_id")
        .selectExpr(
            "doc_id", "source_id", "place - source_place AS diagonal", "place", "length"
        )
        .repartition("doc_id")
        .groupBy(*diagonal_keys, "length", F.expr("place DIV length"))
        .agg(
            F.min("place").alias("start"),
            F.max(F.col("place") + F.col("length")).alias("end"),
        )
    )
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy("start", "end")
    previous_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_gap", F.col("start") > previous_end)
        .withColumn("anchor", F.count_if("after_gap").over(diagonal_window))
        .groupBy(*diagonal_keys, "anchor")
        .agg(F.min("start").alias("x"), F.max("end").alias("end"))
        .groupBy("doc_id", "source_id")
        .agg(
            F.expr(
                "collect_list(struct(x, x - diagonal AS y, end - x AS length)) AS anchors"
            ),
            F.expr("sum(end - x) AS words"),
        )
    )


def _chain_anchors(pairs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return chains long enough to align, with their source block range padded by ``min_words`` on each side."""

    def iter_chain_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        id_pairs = zip(batch["doc_id"].to_pylist(), batch["source_id"].to_pylist())
        for pair, anchors in zip(id_pairs, to_tuple_lists(batch["anchors"])):
            # An anchor long enough to be a passage on its own must not be displaced by several shorter ones.
            long_anchors = select_minimal_cover(
                [anchor for anchor in anchors if anchor[2] >= settings.min_words]
            )
            for chain in extract_chains(
                sorted({*long_anchors, *select_minimal_cover(anchors)}),
                settings.gap_cost,
            ):
                if sum(length for _, _, length in chain) >= settings.min_chain_words:
                    start = chain[0][1] - settings.min_words
                    end = chain[-1][1] + chain[-1][2] + settings.min_words
                    yield *pair, max(
                        start, 0
                    ) // _BLOCK_WORDS, end // _BLOCK_WORDS, chain

    candidate_pairs = pairs.filter(F.col("words") >= settings.min_chain_words)
    return map_arrow_slices(
        candidate_pairs,
        lambda batch: list(zip(*iter_chain_rows(batch))),
        _CHAINS_SCHEMA,
    )


def _explode_blocks(spans: DataFrame) -> DataFrame:
    return spans.withColumn("block", F.explode(F.sequence("first_block", "last_block")))


def _hash_source_blocks(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the word hashes of each source block a chain overlaps. Blocks past the end of the text are empty."""

    def extract_blocks(batch: pa.RecordBatch) -> tuple:
        word_hashes = TokenizedTexts(batch["text"], symbols=True).hashes
        blocks, offsets = from_list_array(batch["blocks"])
        row_indexes = np.repeat(np.arange(len(batch)), np.diff(offsets))
        starts = word_hashes.bounds[row_indexes] + blocks * _BLOCK_WORDS
        counts = np.clip(word_hashes.bounds[row_indexes + 1] - starts, 0, _BLOCK_WORDS)
        block_hashes = word_hashes.values[concat_ranges(starts, counts)].astype(
            np.int32
        )
        return (
            batch["source_id"].take(row_indexes),
            blocks,
            to_list_array(block_hashes, counts_to_offsets(counts)),
        )

    required_blocks = (
        _explode_blocks(chains)
        .groupBy("source_id")
        .agg(F.collect_set("block").alias("blocks"))
    )
    sources = texts.selectExpr("doc_id AS source_id", "text").join(
        required_blocks, "source_id"
    )
    return map_arrow_slices(
        sources, extract_blocks, "source_id bigint, block int, words array<int>"
    )


def _align_chains(
    texts: DataFrame, chains: DataFrame, blocks: DataFrame, settings: PassageSettings
) -> DataFrame:
    def iter_passages(
        target: list[int], source: list[int], offset: int, chain: list[Anchor]
    ) -> Iterator[tuple]:
        shifted_chain = [(x, y - offset, length) for x, y, length in chain]
        for alignment in align_chain(
            shifted_chain, target, source, settings.edit_cost, settings.drop
        ):
            if alignment.end - alignment.start >= settings.min_words:
                yield alignment.start, alignment.end, alignment.source_start + offset, alignment.source_end + offset, alignment.edits

    def align_batch(batch: pa.RecordBatch) -> list:
        tokens = TokenizedTexts(batch["text"], symbols=True)
        passages = set()
        doc_hashes = np.split(
            tokens.hashes.values.astype(np.int32), tokens.hashes.bounds[1:-1]
        )
        for row_index, (hashes, doc_chains) in enumerate(
            zip(doc_hashes, batch["chains"])
        ):
            source_ids, first_blocks, anchors, excerpts = doc_chains.values.flatten()
            target, offsets = (
                hashes.tolist(),
                (first_blocks.to_numpy() * _BLOCK_WORDS).tolist(),
            )
            chain_records = zip(
                source_ids.to_pylist(), offsets, to_tuple_lists(anchors), excerpts
            )
            for source_id, offset, chain, excerpt in chain_records:
                source = excerpt.values.to_numpy().tolist()
                passages.update(
                    (row_index, source_id, *passage)
                    for passage in iter_passages(target, source, offset, chain)
                )
        if not passages:
            return []
        row_indexes, source_ids, starts, ends, *other_columns = np.array(
            sorted(passages)
        ).T
        doc_offsets = tokens.hashes.bounds[row_indexes]
        word_counts = tokens.hashes.counts()[row_indexes]
        next_word_starts = tokens.start_chars(
            doc_offsets + np.minimum(ends, word_counts - 1)
        )
        end_chars = np.where(
            ends < word_counts,
            next_word_starts,
            pc.utf8_length(batch["text"]).to_numpy()[row_indexes],
        )
        start_chars = tokens.start_chars(doc_offsets + starts)
        return [
            batch["doc_id"].take(row_indexes),
            starts,
            ends,
            source_ids,
            *other_columns,
            start_chars,
            end_chars,
        ]

    span_keys = ["doc_id", "source_id", "first_block", "last_block"]
    excerpts = (
        _explode_blocks(chains.select(span_keys).distinct())
        .join(blocks, ["source_id", "block"])
        .groupBy(span_keys)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(block, words))).words) AS excerpt"
            )
        )
    )
    chains_agg = F.collect_list(
        F.struct("source_id", "first_block", "anchors", "excerpt")
    ).alias("chains")
    chains_by_doc = chains.join(excerpts, span_keys).groupBy("doc_id").agg(chains_agg)
    return map_arrow_slices(
        texts.select("doc_id", "text").join(chains_by_doc, "doc_id"),
        align_batch,
        _PASSAGES_SCHEMA,
    )

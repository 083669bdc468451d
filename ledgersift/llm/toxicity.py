"""Detect toxic passages as maximal-scoring segments of token log-odds, and use them to score documents.

1. Count words and stems in toxic and clean examples. Tokens that are significantly more frequent in
   toxic examples are scored by their log-odds under a Dirichlet prior; all others share one negative score.
2. Find every maximal-scoring segment of a text with a linear-time scan.
3. Fit an extreme value distribution to the segments that occur by chance in clean examples. This null
   distribution gives a segment's surprisal for the text's length, so long texts are not penalized.
4. Sum the surprisals of each document and convert the sum to a probability with a logistic curve.

Steps 3 and 4 are fitted on out-of-fold segments, from lexicons that were trained without the example.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.batches import (
    map_arrow_slices,
    make_slice_udf,
    readable,
    share,
    to_list_array,
)
from ledgersift.llm.segments import Lexicon
from ledgersift.llm.tables import materialize, unpack_row, pack_row
from ledgersift.llm.words import RaggedHashes, TokenizedTexts
from ledgersift.operators.joins import lookup

_NUM_FOLDS = 5
_STEM_BYTES = 6
_DEDUP_SHINGLE_WORDS = 5

# Two pseudo-observations of (log1p evidence, label, weight) that keep the logistic fit finite and increasing.
_CURVE_PRIOR = ((0.0, 0.02, 1.0), (3.0, 0.98, 1.0))

_SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<start_char:bigint, end_char:bigint, log_odds:double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and applying the toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their IDs. The prior
    adds a pseudocount of ``prior_count`` to each token, split between the classes in proportion to their
    total token counts. A token is discriminative if its G statistic is at least ``min_significance`` and
    its log-odds is at least ``min_log_odds``; the lexicon keeps the ``max_tokens`` most significant. A
    passage is reported if its E-value (the expected number of segments scoring at least as high in a clean
    text of the same length) is at most ``max_expected``.
    """

    max_examples: int = 50_000
    prior_count: float = 1.0
    min_significance: float = 10.83
    min_log_odds: float = 2.0
    max_tokens: int = 100_000
    max_expected: float = 0.05


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    The E-value, or expected number of segments scoring at least s in a clean text of n words, is
    ``rate * n * exp(-decay * (s - floor))``.
    """

    floor: float
    decay: float
    rate: float

    def surprise(self, segment: Column) -> Column:
        """Return the surprisal (negative log E-value) of one element of ``segments``, given the row's ``n_words``."""
        return self.decay * (segment["log_odds"] - self.floor) - F.log(
            self.rate * F.col("n_words")
        )

    def evidence(self) -> Column:
        """Return log1p of the total surprisal of all segments with an E-value below one."""
        surprisals = F.transform(
            "segments", lambda segment: F.greatest(self.surprise(segment), F.lit(0.0))
        )
        return F.log1p(
            F.aggregate(surprisals, F.lit(0.0), lambda acc, surprisal: acc + surprisal)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, the null distribution of its segment scores, and a logistic calibration curve."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float
    max_expected: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row's ``text`` is toxic overall, and its significant ``passages``.

        Each passage has ``start_char``, ``end_char`` and ``log_odds``. Only the ``text`` column is read.
        Null or empty text gets no passages and the baseline score for zero evidence. Duplicate rows are
        preserved, and other columns pass through unless an output column has the same name.
        """
        get_lexicon = share(docs_df.sparkSession, self.lexicon)
        null_dist = self.chance
        segment_udf = make_slice_udf(
            lambda batch: _segment_texts(batch["text"], get_lexicon()), _SEGMENTS_SCHEMA
        )
        return unpack_row(
            pack_row(docs_df, segment_udf(readable()).alias("scan")).select(
                "row", "scan.*"
            ),
            score=1 / (1 + F.exp(-self.intercept - self.slope * null_dist.evidence())),
            passages=F.filter(
                "segments",
                lambda segment: null_dist.surprise(segment)
                >= -math.log(self.max_expected),
            ),
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

    Other labels are ignored, and 1 takes precedence if an ID has both. Exact duplicates and most
    near-duplicates count as one example. Unless both classes are present, the lexicon is empty and all
    texts get the same score.
    """
    with materialize(
        _sample_examples(docs_df, labels_df, settings.max_examples)
    ) as examples:
        *fold_lexicons, lexicon = _fit_lexicons(examples.rows, settings)
        lexicon_getters = [
            share(docs_df.sparkSession, fold_lexicon) for fold_lexicon in fold_lexicons
        ]

        def segment_out_of_fold(batch: pa.RecordBatch) -> list:
            fold_batches = [
                batch.filter(batch["fold"].to_numpy() == fold)
                for fold in range(_NUM_FOLDS)
            ]
            results = [
                (part["toxic"], *_segment_texts(part["text"], get_lexicon()))
                for part, get_lexicon in zip(fold_batches, lexicon_getters)
                if len(part)
            ]
            return [pa.concat_arrays(column) for column in zip(*results)]

        is_clean = F.expr("1 - toxic")
        min_score = settings.min_log_odds
        excess = F.aggregate(
            "segments.log_odds",
            F.lit(0.0),
            lambda acc, log_odds: acc + log_odds - min_score,
        )
        segmented = materialize(
            map_arrow_slices(
                examples.rows, segment_out_of_fold, f"toxic int, {_SEGMENTS_SCHEMA}"
            ),
            words=F.sum(is_clean * F.col("n_words")),
            segments=F.sum(is_clean * F.size("segments")),
            excess=F.round(F.sum(is_clean * excess), 3),
        )
    with segmented:
        # No segment can score below min_log_odds, so fit the tail to the excess over that threshold.
        num_words, num_segments, excess = (
            1 + (segmented.metrics[name] or 0)
            for name in ("words", "segments", "excess")
        )
        null_dist = ExtremeValueDistribution(
            min_score, decay=num_segments / excess, rate=num_segments / num_words
        )
        points = (
            segmented.rows.groupBy(F.round(null_dist.evidence(), 2), "toxic")
            .count()
            .collect()
        )
    coefficients = _fit_logistic_curve(np.array([*sorted(points), *_CURVE_PRIOR]))
    return ToxicityModel(lexicon, null_dist, *coefficients, settings.max_expected)


def _word_and_stem_hashes(
    tokenized: TokenizedTexts,
) -> tuple[RaggedHashes, RaggedHashes]:
    return tokenized.hashes, tokenized.stems(_STEM_BYTES)


def _segment_texts(texts: pa.Array, lexicon: Lexicon) -> tuple[pa.Array, pa.Array]:
    tokenized = TokenizedTexts(texts)
    segments = lexicon.segments(_word_and_stem_hashes(tokenized))
    fields = [
        tokenized.start_chars(segments.first),
        tokenized.end_chars(segments.last),
        segments.scores,
    ]
    structs = pa.StructArray.from_arrays(fields, ["start_char", "end_char", "log_odds"])
    return pa.array(tokenized.hashes.counts()), to_list_array(
        structs, np.searchsorted(segments.rows, np.arange(len(texts) + 1))
    )


def _sample_examples(docs_df: DataFrame, labels_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` texts with their ``toxic`` label and ``fold``, deduplicated per label by MinHash."""

    def compute_minhash(batch: pa.RecordBatch) -> list:
        shingles = TokenizedTexts(batch["text"]).hashes.ngrams(
            _DEDUP_SHINGLE_WORDS, keep_short=True
        )
        minhashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, shingles.rows(), shingles.values)
        return [minhashes]

    valid_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        limit
    )
    return (
        lookup(
            docs_df.select("doc_id", readable()),
            sampled_labels_df,
            "doc_id",
            "inner",
            size=limit,
        )
        .withColumn(
            "family", make_slice_udf(compute_minhash, "least bigint")("text")["least"]
        )
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .selectExpr("text", "cast(toxic AS int)", f"pmod(family, {_NUM_FOLDS}) AS fold")
    )


def _fit_lexicons(examples_df: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples. Each token is counted once per text."""
    cell_cols = [f"cell_{index}" for index in range(2 * _NUM_FOLDS)]

    def count_tokens(batch: pa.RecordBatch) -> list:
        forms = _word_and_stem_hashes(TokenizedTexts(batch["text"]))
        cell_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        distinct_forms = [form.distinct() for form in forms]
        tokens, token_indexes = np.unique(
            np.concatenate([form.values for form in distinct_forms]),
            return_inverse=True,
        )
        flat_indexes = (
            token_indexes * len(cell_cols)
            + cell_ids[np.concatenate([form.rows() for form in distinct_forms])]
        )
        counts = np.bincount(
            flat_indexes, minlength=len(tokens) * len(cell_cols)
        ).reshape(-1, len(cell_cols))
        # An extra row with a null token holds the total count of words and stems, including repeats.
        totals = np.bincount(
            cell_ids, len(forms) * forms[0].counts(), len(cell_cols)
        ).astype(int)
        return [
            pa.concat_arrays([pa.array(tokens), pa.nulls(1, pa.int64())]),
            *np.vstack([counts, totals]).T,
        ]

    partial_counts_df = map_arrow_slices(
        examples_df,
        count_tokens,
        ", ".join(f"{name} bigint" for name in ("token", *cell_cols)),
    )
    metrics = {
        f"{kind}_{name}": F.coalesce(
            F.sum(F.when(F.isnull("token") == (kind == "all"), F.col(name))), F.lit(0)
        )
        for kind in ("seen", "all")
        for name in cell_cols
    }
    with materialize(
        partial_counts_df.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in cell_cols)
        ),
        **metrics,
    ) as token_counts:
        distinct_totals, raw_totals = (
            np.array([token_counts.metrics[f"{kind}_{name}"] for name in cell_cols])
            for kind in ("seen", "all")
        )
        splits = [
            [2 * fold for fold in range(_NUM_FOLDS) if fold != held_out]
            for held_out in range(_NUM_FOLDS + 1)
        ]
        split_stats = [
            _compute_token_stats(cell_cols, clean_cells, distinct_totals, settings)
            for clean_cells in splits
        ]
        max_significance = F.greatest(*(stats["significance"] for stats in split_stats))
        top_tokens = (
            token_counts.rows.filter(
                F.isnotnull("token") & F.isnotnull(max_significance)
            )
            .orderBy(max_significance.desc(), "token")
            .limit(settings.max_tokens)
            .select(
                "token",
                *(
                    stats.alias(f"split_{index}")
                    for index, stats in enumerate(split_stats)
                ),
            )
            .toArrow()
            .sort_by("token")
        )

    lexicons = []
    for index, clean_cells in enumerate(splits):
        split_tokens = (
            top_tokens.select(["token", f"split_{index}"]).drop_null().flatten()
        )
        tokens, _, log_odds, clean_counts, toxic_counts = (
            column.to_numpy() for column in split_tokens.columns
        )
        hit_rates = [
            hits.sum() / (raw_totals[np.add(clean_cells, label)].sum() + 1)
            for label, hits in enumerate((clean_counts, toxic_counts))
        ]
        lexicons.append(
            Lexicon(
                tokens,
                log_odds,
                min(math.log1p(-hit_rates[1]) - math.log1p(-hit_rates[0]), 0.0),
            )
        )
    return lexicons


def _compute_token_stats(
    cell_cols: list[str],
    clean_cells: list[int],
    cell_totals: np.ndarray,
    settings: ToxicitySettings,
) -> Column:
    """Return a struct of a token's statistics over the given folds, or null if it is not discriminative in them."""
    clean_count, toxic_count = (
        F.expr(" + ".join(cell_cols[cell + label] for cell in clean_cells))
        for label in (0, 1)
    )
    clean_total, toxic_total = (
        int(cell_totals[np.add(clean_cells, label)].sum()) + 1 for label in (0, 1)
    )
    classes = [
        (toxic_count, toxic_total / (clean_total + toxic_total)),
        (clean_count, clean_total / (clean_total + toxic_total)),
    ]
    log_rates = [
        F.log(count / fraction + settings.prior_count) for count, fraction in classes
    ]
    g_terms = [
        F.when(
            count > 0, count * F.log(count / fraction / (clean_count + toxic_count))
        ).otherwise(0)
        for count, fraction in classes
    ]
    significance = 2 * (g_terms[0] + g_terms[1])
    log_odds = log_rates[0] - log_rates[1]
    return F.when(
        (significance >= settings.min_significance)
        & (log_odds >= settings.min_log_odds),
        F.struct(
            significance.alias("significance"), log_odds, clean_count, toxic_count
        ),
    )


def _fit_logistic_curve(points: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, weight) rows with damped Newton steps; return (intercept, slope)."""
    evidence, labels, weights = points.T
    design_matrix = np.column_stack([np.ones(len(points)), evidence])
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = 1 / (
            1 + np.exp(-np.clip(design_matrix @ coefficients, -30, 30))
        )
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(2),
            design_matrix.T @ (weights * (labels - probabilities)),
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])

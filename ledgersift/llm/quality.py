"""Threshold-based text quality rules, compiled into a single projection with no shuffle or Python UDFs.

The metrics follow the filters in Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.columns import array_sum, let, null_to_empty, split_on_whitespace
from ledgersift.llm.tables import unpack_row, pack_row

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from or an not have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par pas sur au avec ne il
    de la que el en y a los se del las un por con no una su para es al lo como
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_stop_words",
    "n_digits",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRule:
    """Require ``count``, or the ratio of ``count`` to ``per``, to fall within inclusive bounds.

    The rule is skipped for texts with fewer than ``from_words`` words, or when the ``per`` count is 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"rule {self.name} uses {sorted(unknown)}; the counts are {COUNT_COLUMNS}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return a non-null boolean column that is true when ``counts`` violates the rule."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        is_out_of_bounds = (value < F.lit(self.at_least)) | (
            value > F.lit(self.at_most)
        )
        return F.coalesce(
            is_out_of_bounds & (counts["n_words"] >= self.from_words), F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("digits", "n_digits", "word_chars", at_most=0.4, from_words=50),
    QualityRule("shouting", "n_capitals", "word_chars", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.05, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", "n_lines", at_least=3, from_words=50),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50
    ),
)


def assess(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each row's full ``text`` and add the ``COUNT_COLUMNS``, ``broken_rules`` names and ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are not counted. Null text is treated as empty:
    all counts are 0 and it fails as too short. Rows are evaluated independently, so duplicates are
    preserved. Other columns pass through unless an output column of the same name overwrites them.
    Pass custom ``stop_words`` for languages not covered by ``STOP_WORDS``.
    """
    evaluated = pack_row(
        docs, _evaluate_rules(F.col("text"), rules, stop_words).alias("verdict")
    )
    return unpack_row(
        evaluated,
        **{
            name: F.col("verdict")[name]
            for name in (*COUNT_COLUMNS, "broken_rules", "kept")
        },
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess`` would mark as ``kept``, without adding columns."""
    return docs.filter(_evaluate_rules(F.col("text"), rules, stop_words)["kept"])


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.array_compact(rule_names)
        count_fields = (counts[name].alias(name) for name in COUNT_COLUMNS)
        return F.struct(
            *count_fields,
            violations.alias("broken_rules"),
            (F.size(violations) == 0).alias("kept"),
        )

    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = F.struct(split_on_whitespace(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda tokens: _compute_text_counts(
                text, tokens["words"], tokens["lines"], stop_words
            ),
        ),
        apply_rules,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1)["hash"] == ngram["hash"]) | (
                F.get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        # Skip the sort in the common case where the text has no duplicate n-grams.
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    def hash_ngrams(word_hashes: Column) -> Column:
        num_ngrams = F.greatest(F.size(word_hashes) - (REPEAT_WINDOW - 1), F.lit(0))
        shifted = (
            F.slice(word_hashes, shift + 1, num_ngrams)
            for shift in range(REPEAT_WINDOW)
        )
        return F.transform(F.arrays_zip(*shifted), lambda ngram: F.xxhash64(ngram))

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_from_hashes,
    )

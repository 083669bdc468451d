"""Detect license notices with a positional index of their rarest words, using only Spark SQL functions.

1. Compute the document frequency of every template word in one pass.
2. Index each template by its words with the highest inverse document frequency. Indexing two more
   words than the allowed misses guarantees that every true match contains at least two.
3. Each indexed word in a document votes for the start position of its templates. Two votes that
   agree within the template's slack produce a candidate.
4. A candidate is a match if enough template words are in position and all key phrases are present.

Steps 3 and 4 run in a single projection, so no text is shuffled. The index size depends only on the templates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.columns import let, null_to_empty
from ledgersift.llm.license_templates import (
    TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
    tokenize,
)
from ledgersift.llm.tables import unpack_row, pack_row

_MIN_AGREEING_VOTES = 2

Postings = Mapping[str, Sequence[tuple[int, int]]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words`` and ``matches``, sorted by template and position.

    Each match has a ``template`` index, a ``label``, a zero-based ``start_word`` and a ``coverage``, the
    fraction of template words found in position. Case and punctuation are ignored. Matches of different
    templates may overlap, and all are returned. Null or empty texts have no words and no matches, and
    duplicate rows are preserved. Other columns pass through, but output columns overwrite existing
    columns of the same name.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    postings = build_rare_word_postings(
        templates, compute_document_frequencies(docs, templates)
    )
    template_array = F.array(*(_template_to_struct(template) for template in templates))

    def scan(words: Column) -> Column:
        candidates = let(
            _collect_votes(words, postings),
            lambda votes: _filter_supported_votes(votes, template_array),
        )
        verified = F.transform(
            candidates,
            lambda vote: _verified(words, vote, template_array[vote["template"]]),
        )
        matches = let(
            F.array_compact(verified),
            lambda hits: _deduplicate_adjacent_matches(hits, template_array),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    scanned = pack_row(docs, let(_tokenize_text_column(), scan).alias("scan"))
    return unpack_row(
        scanned, n_words=F.col("scan.n_words"), matches=F.col("scan.matches")
    )


def compute_document_frequencies(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, int]:
    """Count the documents containing each template word. Words that never occur are omitted."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_words = docs.select(
        F.explode_outer(
            F.array_intersect(_tokenize_text_column(), F.lit(vocabulary))
        ).alias("word")
    )
    return {
        word: count
        for word, count in doc_words.groupBy("word").count().collect()
        if word
    }


def build_rare_word_postings(
    templates: Sequence[LicenseTemplate], frequencies: Mapping[str, int]
) -> Postings:
    """Map the rarest words of each template to their ``(template index, word offset)`` postings."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        by_rarity = sorted(
            enumerate(template.words), key=lambda entry: frequencies.get(entry[1], 0)
        )
        for offset, word in by_rarity[: template.allowed_misses + _MIN_AGREEING_VOTES]:
            postings[word].append((template_index, offset))
    return postings


def _tokenize_text_column() -> Column:
    return F.regexp_extract_all(F.lower(null_to_empty("text")), F.lit(WORD_PATTERN), 0)


def _template_to_struct(template: LicenseTemplate) -> Column:
    phrases = [f" {' '.join(tokenize(phrase))} " for phrase in template.key_phrases]
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(template.words).alias("words"),
        F.lit(phrases).cast("array<string>").alias("key_phrases"),
        F.lit(template.allowed_misses).alias("allowed_misses"),
        F.lit(template.slack).alias("slack"),
    )


def _collect_votes(words: Column, postings: Postings) -> Column:
    """Return the sorted ``(template, start)`` votes from the indexed words in a text."""
    index = F.map_from_arrays(
        F.lit(list(postings)),
        F.lit([[list(entry) for entry in p] for p in postings.values()]),
    )
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(list(postings)), pos))
    )

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda p: F.struct(p[0].alias("template"), (pos - p[1]).alias("start")),
        )

    return F.sort_array(F.flatten(F.transform(positions, get_votes)))


def _filter_supported_votes(votes: Column, template_array: Column) -> Column:
    """Keep the distinct votes supported by an adjacent vote. Single-word templates need no support."""

    def is_candidate(vote: Column, i: Column) -> Column:
        template = template_array[vote["template"]]
        prev_vote = F.get(votes, i - 1)
        next_vote = F.get(votes, i + 1)
        is_supported = _is_near(prev_vote, vote, "start", template) | _is_near(
            next_vote, vote, "start", template
        )
        return ~prev_vote.eqNullSafe(vote) & (
            is_supported | (F.size(template["words"]) == 1)
        )

    return F.filter(votes, is_candidate)


def _is_near(other: Column, current: Column, field: str, template: Column) -> Column:
    is_near = (other["template"] == current["template"]) & (
        F.abs(other[field] - current[field]) <= template["slack"]
    )
    return F.coalesce(is_near, F.lit(False))


def _verified(words: Column, vote: Column, template: Column) -> Column:
    """Return the match at a candidate position, or null if verification fails."""
    start = vote["start"]
    slack = template["slack"]
    length = F.size(template["words"])

    def get_window(first: Column, last: Column) -> Column:
        return F.transform(
            F.sequence(first - slack, last + slack), lambda pos: F.get(words, pos)
        )

    def build_match(matched_count: Column) -> Column:
        passage = F.concat(
            F.lit(" "),
            F.array_join(get_window(start, start + length - 1), " "),
            F.lit(" "),
        )
        has_phrases = F.forall(
            template["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        match_struct = F.struct(
            vote["template"].alias("template"),
            template["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("long").alias("start_word"),
            (matched_count / length).alias("coverage"),
        )
        return F.when(
            (length - matched_count <= template["allowed_misses"]) & has_phrases,
            match_struct,
        )

    matched_words = F.filter(
        template["words"],
        lambda word, i: F.array_contains(get_window(start + i, start + i), word),
    )
    return let(F.size(matched_words), build_match)


def _deduplicate_adjacent_matches(matches: Column, template_array: Column) -> Column:
    """Keep the first of adjacent matches, since an inserted or deleted word makes a notice match at two starts."""
    return F.filter(
        matches,
        lambda match, i: ~_is_near(
            F.get(matches, i - 1),
            match,
            "start_word",
            template_array[match["template"]],
        ),
    )

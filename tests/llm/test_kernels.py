"""The functions that run inside tasks, each against a brute-force version."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm.chaining import (
    align_chain,
    compute_chain_scores,
    select_minimal_cover,
)
from ledgersift.llm.segments import find_maximal_segments
from ledgersift.llm.simhash import ShingleWeights, Vocabulary, weighted_jaccard_scores
from ledgersift.llm.words import RaggedHashes, TokenizedTexts
from tests.llm.corpus import tokenize_words

thorough_settings = settings(max_examples=150)
texts_strategy = st.lists(
    st.text("aAbbbbbbbbÉé1漢 \n,—😀\x00", max_size=40), min_size=1, max_size=5
)
shingles = st.lists(st.integers(0, 5), min_size=1, max_size=14)
anchors_strategy = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30), st.integers(1, 8)),
    min_size=1,
    max_size=7,
)

WEIGHTS = ShingleWeights(np.array([0, 1]), np.array([1, 2]), 3)


def total_shingle_weight(counts: Counter) -> int:
    return sum(count * min(shingle + 1, 3) for shingle, count in counts.items())


@thorough_settings
@given(texts_strategy, st.booleans(), st.integers(1, 3))
def test_hashes_are_equal_exactly_for_equal_ngrams(batch, spaced, length):
    split = [
        text.encode().lower().split() if spaced else tokenize_words(text)
        for text in batch
    ]
    expected = [
        [
            tuple(own[at : at + length])
            for at in range(max(len(own) - length + 1, bool(own)))
        ]
        for own in split
    ]
    hashes = TokenizedTexts(pa.array(["cut off", *batch])[1:], spaced).hashes.ngrams(
        length, keep_short=True
    )
    assert hashes.counts().tolist() == [len(own) for own in expected]
    assert hashes.distinct().counts().tolist() == [len(set(own)) for own in expected]
    ngrams = [ngram for own in expected for ngram in own]
    assert (
        len(set(ngrams))
        == len(set(hashes.values))
        == len(set(zip(ngrams, hashes.values)))
    )


@thorough_settings
@given(texts_strategy)
def test_symbols_are_words_only_where_they_stand_alone(batch):
    words = TokenizedTexts(pa.array(batch), symbols=True)
    every = np.arange(len(words.hashes.values))
    spans = zip(words.hashes.rows(), words.start_chars(every), words.end_chars(every))
    expected = [
        word for run in " ".join(batch).split() for word in tokenize_words(run) or [run]
    ]
    assert [batch[row][start:end].lower() for row, start, end in spans] == expected


@thorough_settings
@given(texts_strategy)
def test_words_know_their_code_points(batch):
    words = TokenizedTexts(pa.array(batch))
    every = np.arange(len(words.hashes.values))
    spans = zip(words.hashes.rows(), words.start_chars(every), words.end_chars(every))
    assert [
        batch[row][start:end].lower() for row, start, end in spans
    ] == tokenize_words(" ".join(batch))


@thorough_settings
@given(st.lists(st.integers(-5, 5).filter(bool), max_size=14))
def test_the_linear_scan_finds_all_maximal_segments(scores):
    def recursive(start, end):
        spans = [
            (sum(scores[i:j]), i - j, -i)
            for i, j in combinations(range(start, end + 1), 2)
        ]
        best, length, first = max(spans, default=(0, 0, 0))
        first, after = -first, -first - length
        return (
            [*recursive(start, first), (first, after - 1), *recursive(after, end)]
            if best > 0
            else []
        )

    positive = [place for place, score in enumerate(scores) if score > 0]
    found = find_maximal_segments(
        [sum(scores[:at]) for at in positive],
        [sum(scores[: at + 1]) for at in positive],
    )
    assert [(positive[first], positive[last]) for first, last in found] == recursive(
        0, len(scores)
    )


@thorough_settings
@given(shingles, shingles)
def test_sliding_similarities_are_exact(stretch, item):
    windows = [
        Counter(stretch[at : at + len(item)])
        for at in range(max(1, len(stretch) - len(item) + 1))
    ]
    expected = [
        total_shingle_weight(window & Counter(item))
        / total_shingle_weight(window | Counter(item))
        for window in windows
    ]
    assert weighted_jaccard_scores(
        np.array(stretch), np.array(item), WEIGHTS
    ).tolist() == pytest.approx(expected)


@thorough_settings
@given(
    st.lists(shingles, min_size=1, max_size=3),
    st.sets(st.tuples(st.integers(0, 5), st.integers(1, 6))),
)
def test_exactly_the_windows_with_enough_known_weight_are_fingerprinted(batch, known):
    bounds = np.cumsum([0, *map(len, batch)])
    expected = [
        (length, origin + at)
        for length in range(1, 7)
        for origin, text in zip(bounds, batch)
        for at in range(max(1, len(text) - length + 1))
        if total_shingle_weight(
            Counter(
                shingle
                for shingle in text[at : at + length]
                if (shingle, length) in known
            )
        )
        > length
    ]
    values, lengths = np.array(sorted(known), int).reshape(-1, 2).T
    found = Vocabulary.of(values, lengths, lengths + 1).stretches(
        RaggedHashes(np.concatenate(batch), bounds), WEIGHTS
    )
    assert [
        (length, at)
        for length, first, last in zip(*found)
        for at in range(first, last + 1)
    ] == expected


@thorough_settings
@given(anchors_strategy)
def test_the_fenwick_sweep_finds_the_best_chain(matches):
    def score(chain):
        gaps = [(b[0] - a[0] - a[2], b[1] - a[1] - a[2]) for a, b in pairwise(chain)]
        is_ordered = all(min(gap) >= 0 for gap in gaps)
        return (
            sum(length for _, _, length in chain) - 0.25 * sum(map(sum, gaps))
            if is_ordered
            else 0
        )

    matches = sorted(matches)
    best = max(
        score(chain)
        for size in range(len(matches))
        for chain in combinations(matches, size + 1)
    )
    assert max(compute_chain_scores(matches, 0.25)[0]) == best


@thorough_settings
@given(anchors_strategy)
def test_thinning_anchors_uncovers_no_word(matches):
    def covered(chosen):
        return {place for x, _, length in chosen for place in range(x, x + length)}

    assert covered(select_minimal_cover(matches)) == covered(matches)


def test_an_alignment_crosses_edits_and_stops_at_unrelated_text():
    source = list(range(200))
    copy = [
        -1,
        -2,
        *source[20:50],
        -3,
        *source[51:80],
        -4,
        -5,
        *source[80:110],
        *source[111:150],
        -6,
        -7,
    ]
    assert list(align_chain([(40, 58, 6)], copy, source, 5, 24)) == [
        (2, len(copy) - 2, 20, 150, 4)
    ]

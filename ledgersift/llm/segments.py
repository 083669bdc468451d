"""Find and score the maximal-scoring segments in a sequence of token scores."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.batches import find_run_starts
from ledgersift.llm.words import RaggedHashes


class Segments(NamedTuple):
    """Segments in a batch of texts: row index, first and last token index (relative to the batch), and score."""

    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    Takes the cumulative sums just before and just after each positive score. Returns the indexes of
    the first and last positive score in each segment.
    """
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, predecessor = last, len(stack) - 1
        while True:
            while (
                predecessor >= 0
                and sums_before[stack[predecessor][0]] >= sums_before[first]
            ):
                predecessor = stack[predecessor][2]
            if predecessor < 0 or sums_after[stack[predecessor][1]] >= end_sum:
                break
            first, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((first, last, predecessor))
    return [(first, last) for first, last, _ in stack]


class Lexicon(NamedTuple):
    """Sorted discriminative ``tokens`` with their positive ``log_odds``. All other tokens get the negative score ``other``."""

    tokens: np.ndarray
    log_odds: np.ndarray
    other: float

    def segments(self, word_forms: Sequence[RaggedHashes]) -> Segments:
        """Return all maximal-scoring segments of each text, scoring a word by the highest log-odds of its forms."""
        lexicon_indexes = (
            pc.index_in(form.values, pa.array(self.tokens)).fill_null(-1).to_numpy()
            for form in word_forms
        )
        word_scores = np.max(
            [np.append(self.log_odds, 0)[indexes] for indexes in lexicon_indexes],
            axis=0,
        )
        hits = np.flatnonzero(word_scores)
        (rows, positions), hit_scores = word_forms[0].locate(hits), word_scores[hits]
        starts = find_run_starts(rows).tolist()
        spans = []
        scores = []
        for start, end in zip(starts, [*starts[1:], len(hits)]):
            cum_scores = np.cumsum(hit_scores[start:end] - self.other) + self.other * (
                positions[start:end] + 1
            )
            sums_before = (cum_scores - hit_scores[start:end]).tolist()
            sums_after = cum_scores.tolist()
            for first, last in find_maximal_segments(sums_before, sums_after):
                spans.append((start + first, start + last))
                scores.append(sums_after[last] - sums_before[first])
        first, last = np.array(spans, int).reshape(-1, 2).T
        return Segments(rows[first], hits[first], hits[last], np.array(scores))

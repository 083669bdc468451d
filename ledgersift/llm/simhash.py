"""Sliding-window SimHash and similarity computations over weighted shingles, for use on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgersift.llm.batches import counts_to_offsets, concat_ranges, find_run_starts
from ledgersift.llm.words import RaggedHashes, mix64


class ShingleWeights(NamedTuple):
    """Weight lookup: shingles in the sorted ``common`` array get their ``reduced`` weight, and all others get ``full``."""

    common: np.ndarray
    reduced: np.ndarray
    full: int

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the weight of each shingle."""
        left, right = (
            np.searchsorted(self.common, shingles, side) for side in ("left", "right")
        )
        return np.append(self.reduced, self.full)[np.where(left < right, left, -1)]


class Vocabulary(NamedTuple):
    """Index from shingles to the lengths of items containing them and the minimum overlap weight for each length.

    ``sieve`` is a bitmap prefilter on the low bits of the hash, which avoids a binary search for most
    shingles that are not in the index.
    """

    shingles: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, lengths: np.ndarray, min_overlaps: np.ndarray
    ) -> Vocabulary:
        """Build the index from unsorted entries."""
        order = np.argsort(shingles)
        bitmap = np.zeros(8 << len(shingles).bit_length(), bool)
        bitmap[shingles & (len(bitmap) - 1)] = True
        return cls(shingles[order], lengths[order], min_overlaps[order], bitmap)

    def stretches(
        self, texts: RaggedHashes, weights: ShingleWeights
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of candidate windows whose indexed shingles reach the minimum overlap weight.

        Returns the window length, first window start and last window start of each run. No other window
        can be similar to an item. A text shorter than the window counts as one window.
        """
        candidates = np.flatnonzero(self.sieve[texts.values & (len(self.sieve) - 1)])
        left, right = (
            np.searchsorted(self.shingles, texts.values[candidates], side)
            for side in ("left", "right")
        )
        entries = concat_ranges(left, right - left)
        positions = np.repeat(candidates, right - left)
        order = np.argsort(self.lengths[entries], kind="stable")
        entries = entries[order]
        positions = positions[order]
        lengths, (rows, _) = self.lengths[entries], texts.locate(positions)

        # Starting from each hit, find the hit at which the cumulative weight reaches the minimum overlap.
        cum_weights = counts_to_offsets(weights.of(texts.values[positions]))
        end_hits = (
            np.searchsorted(cum_weights, cum_weights[:-1] + self.needed[entries]) - 1
        )
        is_reached = end_hits < len(positions)
        end_hits = np.where(is_reached, end_hits, 0)
        text_starts = texts.bounds[rows]
        text_ends = texts.bounds[rows + 1]
        min_starts = np.maximum(positions[end_hits] - lengths + 1, text_starts)
        max_starts = np.minimum(positions, np.maximum(text_starts, text_ends - lengths))
        is_valid = (
            is_reached
            & (lengths[end_hits] == lengths)
            & (rows[end_hits] == rows)
            & (min_starts <= max_starts)
        )
        lengths = lengths[is_valid]
        rows = rows[is_valid]
        min_starts = min_starts[is_valid]
        max_starts = max_starts[is_valid]

        cum_gaps = np.cumsum(min_starts > np.roll(max_starts, 1) + 1)
        run_starts = find_run_starts(lengths, rows, cum_gaps)
        return (
            lengths[run_starts],
            min_starts[run_starts],
            max_starts[np.roll(run_starts, -1) - 1],
        )


def compute_simhashes(
    shingles: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    num_hashes: int,
) -> np.ndarray:
    """Return ``num_hashes`` independent SimHashes per shingle range, flattened in range order.

    Each bit is set by a weighted majority vote of the shingles in the range.
    """
    simhashes = np.zeros((len(starts), num_hashes), np.int64)
    for hash_index in range(num_hashes):
        for bit in range(64):
            cum_votes = counts_to_offsets(
                np.where(shingles >> bit & 1, weights, -weights)
            )
            simhashes[:, hash_index] |= (cum_votes[ends] > cum_votes[starts]).astype(
                np.int64
            ) << bit
        shingles = mix64(shingles)
    return simhashes.ravel()


def weighted_jaccard_scores(
    span: np.ndarray, item: np.ndarray, weights: ShingleWeights
) -> np.ndarray:
    """Return the weighted multiset Jaccard similarity between ``item`` and each item-sized window of ``span``."""
    window_size = min(len(item), len(span))
    cum_weights = counts_to_offsets(weights.of(span))
    overlaps = _weighted_overlaps(span, item, weights)
    return overlaps / (
        cum_weights[window_size:]
        - cum_weights[:-window_size]
        + weights.of(item).sum()
        - overlaps
    )


def containment_scores(
    span: np.ndarray, item: np.ndarray, weights: ShingleWeights
) -> np.ndarray:
    """Return the fraction of the item's weight contained in each item-sized window of ``span``."""
    return _weighted_overlaps(span, item, weights) / weights.of(item).sum()


def _weighted_overlaps(
    span: np.ndarray, item: np.ndarray, weights: ShingleWeights
) -> np.ndarray:
    """Return the weight of the multiset intersection between ``item`` and each window of ``span``.

    If a shingle occurs ``c`` times in the item, only its first ``c`` occurrences in a window count. The
    windows in which an occurrence counts are consecutive, so one cumulative sum gives all overlaps.
    """
    window_size = min(len(item), len(span))
    sorted_item = np.sort(item)
    order = np.argsort(span, kind="stable")
    sorted_span = span[order]
    lag_indexes = np.arange(len(order)) - (
        np.searchsorted(sorted_item, sorted_span, "right")
        - np.searchsorted(sorted_item, sorted_span)
    )
    lag_matches = (lag_indexes >= 0) & (
        sorted_span.take(lag_indexes, mode="clip") == sorted_span
    )
    first_windows = (
        np.maximum(
            np.where(lag_matches, order.take(lag_indexes, mode="clip"), -1),
            order - window_size,
        )
        + 1
    )

    span_weights = weights.of(span)
    deltas = np.bincount(
        first_windows, span_weights[order], len(span_weights) + 1
    ) - np.append(0, span_weights)
    return np.cumsum(deltas)[: len(span_weights) - window_size + 1]

"""Anchor chaining and alignment between two texts. Runs on executors.

An *anchor* is an exact match ``(x, y, length)``: its offset in the copy, offset in the source, and length in words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

Anchor = tuple[int, int, int]


class Alignment(NamedTuple):
    """Aligned word ranges in a copy and its source, with the number of substitutions, insertions and deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree with point updates and prefix-maximum queries in O(log n) time."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def among_first(self, prefix_len: int) -> tuple:
        best = self._tree[0]
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def select_minimal_cover(anchors: Sequence[Anchor]) -> list[Anchor]:
    """Return the fewest anchors that cover the same words of the copy, sorted by ``x``.

    Periodic text produces many redundant anchors.
    """
    cover: list[Anchor] = []
    for x, y, length in sorted(
        anchors, key=lambda anchor: (anchor[0], -anchor[2], anchor[1])
    ):
        if not cover or x + length > cover[-1][0] + cover[-1][2]:
            while len(cover) > 1 and cover[-2][0] + cover[-2][2] >= x:
                cover.pop()
            cover.append((x, y, length))
    return cover


def compute_chain_scores(
    anchors: Sequence[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and each anchor's predecessor index (-1 if none).

    ``anchors`` must be sorted by ``x``. A chain is colinear: it advances in both texts. Its score is the number
    of matched words minus ``gap_cost`` per word skipped in either text. The gap cost separates into one term
    per anchor, so a sweep over the copy needs only a prefix maximum, by source end, over the anchors already passed.
    """
    source_ends = sorted(y + length for _, y, length in anchors)
    pending = sorted(
        range(len(anchors)), key=lambda i: anchors[i][0] + anchors[i][2], reverse=True
    )
    tree = _MaxFenwickTree(len(anchors), (float("-inf"), -1))
    scores, predecessors = [], []
    for x, y, length in anchors:
        while (prev := anchors[pending[-1]])[0] + prev[2] <= x:
            i = pending.pop()
            gap_offset = gap_cost * (prev[0] + prev[1] + 2 * prev[2])
            tree.offer(
                bisect_right(source_ends, prev[1] + prev[2]),
                (scores[i] + gap_offset, i),
            )
        prefix_max, i = tree.among_first(bisect_right(source_ends, y))
        gain = prefix_max - gap_cost * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(i if gain > 0 else -1)
    return scores, predecessors


def extract_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> Iterator[list[Anchor]]:
    """Split anchors sorted by ``x`` into disjoint chains, yielding the highest-scoring first."""
    scores, predecessors = compute_chain_scores(anchors, gap_cost)
    visited = {-1}
    for i in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Anchor],
    copy: Sequence[int],
    source: Sequence[int],
    edit_cost: float,
    x_drop: float,
) -> Iterator[Alignment]:
    """Extend an alignment in both directions from each anchor not already covered by an earlier alignment."""
    aligned_end = 0
    for x, y, length in chain:
        if x + length > aligned_end:
            left = _extend_xdrop(copy, source, x - 1, y - 1, -1, edit_cost, x_drop)
            right = _extend_xdrop(copy, source, x, y, 1, edit_cost, x_drop)
            aligned_end = x + right[0]
            yield Alignment(
                x - left[0], aligned_end, y - left[1], y + right[1], left[2] + right[2]
            )


def _extend_xdrop(
    copy: Sequence[int],
    source: Sequence[int],
    x: int,
    y: int,
    step: int,
    edit_cost: float,
    x_drop: float,
) -> tuple[int, int, int]:
    """Return the copy length, source length and edit count of the best extension from ``(x, y)`` in one direction.

    Uses greedy X-drop extension (Zhang et al., 2000): for each edit count, extend every diagonal
    as far as it matches, and prune those that fall ``x_drop`` below the best score.
    """
    max_i, max_j = (len(copy) - x, len(source) - y) if step > 0 else (x + 1, y + 1)
    best_score = 0.0
    best = (0, 0, 0)
    wavefront = {0: 0}
    for edits in count():
        next_wavefront: dict[int, int] = {}
        for diagonal, i in wavefront.items():
            j = i - diagonal
            while (
                i < max_i and j < max_j and copy[x + step * i] == source[y + step * j]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - edit_cost * edits
            if score > best_score:
                best_score, best = score, (i, j, edits)
            if score > best_score - x_drop:
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_i <= max_i
                        and next_j <= max_j
                        and next_i > next_wavefront.get(next_i - next_j, -1)
                    ):
                        next_wavefront[next_i - next_j] = next_i
        if not (wavefront := next_wavefront):
            return best

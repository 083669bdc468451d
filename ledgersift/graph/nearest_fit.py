"""NumPy search for the nearest payment with a matching amount, over rows that Spark has bucketed and sorted.

This module imports nothing from the package, so Spark can serialize it with each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def proposals(
    batches: Iterator[pa.RecordBatch], least_share: float, within: int
) -> Iterator[pa.RecordBatch]:
    """Yield each receipt's next matching payment and each payment's last matching receipt as ``partner``, per cell."""
    for table in _rebatch_by_cell(batches):
        is_cell_start, node, is_receipt, micros, amount, is_own_band = (
            column.to_numpy() for column in table.columns
        )
        cell_id, min_amount, last_idx = (
            np.cumsum(is_cell_start),
            np.where(is_receipt, amount * least_share, amount),
            len(node) - 1,
        )
        forward_pairs = _find_next_overlap(
            cell_id, is_receipt, ~is_receipt, min_amount, amount
        )
        # Non-matching receipts in the cell's own amount band can only be too small, and the others only too large.
        # Searching the two groups separately keeps non-matches in contiguous runs that can be skipped.
        backward_pairs = (
            last_idx
            - _find_next_overlap(
                -cell_id[::-1],
                ~is_receipt[::-1],
                (is_receipt & band_mask)[::-1],
                min_amount[::-1],
                amount[::-1],
            )
            for band_mask in (is_own_band, ~is_own_band)
        )
        pairs = np.hstack([forward_pairs, *backward_pairs])
        row_idx, partner_idx = pairs[
            :, np.abs(micros[pairs[0]] - micros[pairs[1]]) <= within
        ]
        yield pa.record_batch(
            {
                "node": node[row_idx],
                "is_receipt": is_receipt[row_idx],
                "partner": node[partner_idx],
            }
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        cell_starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
        if buffer and len(cell_starts):
            yield pa.Table.from_batches([*buffer, batch.slice(0, cell_starts[-1])])
            buffer, batch = [], batch.slice(cell_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_next_overlap(
    cell_id: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Pair each query row with the next candidate row in its cell whose range overlaps its own.

    Returns a 2 x N array of query and candidate indices. Runs of candidates entirely above or entirely
    below the query range are skipped by binary lifting over sparse tables of range minima and maxima.
    """
    query_idx, candidate_idx = np.flatnonzero(is_query), np.flatnonzero(is_candidate)
    pos, end = np.searchsorted(candidate_idx, query_idx), np.searchsorted(
        cell_id[candidate_idx], cell_id[query_idx], "right"
    )
    min_table = [low[candidate_idx]]
    max_table = [high[candidate_idx]]
    for level in range(int((end - pos).max(initial=1)).bit_length() - 1):
        min_table.append(
            np.minimum(min_table[-1][: -(1 << level)], min_table[-1][1 << level :])
        )
        max_table.append(
            np.maximum(max_table[-1][: -(1 << level)], max_table[-1][1 << level :])
        )

    def is_disjoint(level: int) -> np.ndarray:
        is_above = min_table[level].take(pos, mode="clip") > high[query_idx]
        return is_above | (max_table[level].take(pos, mode="clip") < low[query_idx])

    matches = [np.empty((2, 0), np.int64)]
    is_pending = pos < end
    while is_pending.any():
        query_idx, pos, end = query_idx[is_pending], pos[is_pending], end[is_pending]
        for level in reversed(range(len(min_table))):
            pos += ((pos + (1 << level) <= end) & is_disjoint(level)) * (1 << level)
        is_match = (pos < end) & ~is_disjoint(0)
        matches.append(np.stack([query_idx[is_match], candidate_idx[pos[is_match]]]))
        is_pending = (pos < end) & ~is_match
    return np.hstack(matches)

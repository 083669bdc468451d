"""Approximate nearest-neighbour search from alerted to normal accounts, without a cross join.

This uses an inverted file (IVF) index. Pivots sampled from the normal accounts partition the space into
cells, each normal account is assigned to its nearest pivot, and each alerted account probes its few
nearest cells. Distances are exact, but a true neighbour in an unprobed cell can be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.numeric import seeded_hash
from ledgersift.ml import distances
from ledgersift.operators.features import NUMERIC_FEATURES
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.operators.sampling import SEED, among_lowest
from ledgersift.sources.scratch import Staged, materialize

cloudpickle.register_pickle_by_value(distances)

NUM_NEIGHBOURS = 5
NUM_PROBE_CELLS = 12

_MAX_PIVOTS = 100_000
_NUM_FEATURES = len(NUMERIC_FEATURES)


def find_nearest_normal_accounts(
    scaled_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    num_probes: int = NUM_PROBE_CELLS,
    block_rows: int = 50_000,
) -> DataFrame:
    """Rank the ``k`` nearest normal accounts of every alerted account by Euclidean distance.

    Skewed cells are split into blocks of about ``block_rows`` accounts per side. Every block of queries
    (alerted) is compared with every block of candidates (normal), so splitting loses no matches.
    """
    vectors = scaled_df.select(
        "acct_id", LABEL_COLUMN, F.array(*NUMERIC_FEATURES).alias("vector")
    )
    # Among accounts with identical vectors, only the first k can ever be nearest neighbours.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("acct_id")
    )
    normal = Staged(
        vectors.filter(F.col(LABEL_COLUMN) == 0)
        .withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k)
    )
    pivots = _sample_pivots(normal)

    def assign_cells(accounts: DataFrame, num_cells: int) -> DataFrame:
        return accounts.select(
            "acct_id",
            LABEL_COLUMN,
            "vector",
            F.explode(_nearest_cells(pivots, num_cells)).alias("cell"),
        )

    # Every cell contains at least its own pivot, so probing k cells always yields enough candidates.
    probes = assign_cells(vectors.filter(F.col(LABEL_COLUMN) == 1), max(k, num_probes))
    blocks = _assign_join_blocks(
        materialize(probes.union(assign_cells(normal.rows, 1))), block_rows
    )

    def search_block(block: pa.Table) -> pa.Table:
        is_query = block[LABEL_COLUMN].to_numpy() == 1
        queries = block.filter(is_query)
        candidates = block.filter(~is_query)
        query_matrix, candidate_matrix = (
            distances.to_matrix(side["vector"], _NUM_FEATURES)
            for side in (queries, candidates)
        )
        nearest = distances.find_nearest_neighbours(query_matrix, candidate_matrix, k)
        query_indexes = np.repeat(np.arange(len(query_matrix)), nearest.shape[1])
        match_indexes = nearest.ravel()
        return pa.table(
            {
                "alerted_id": queries["acct_id"].take(query_indexes),
                "acct_id": candidates["acct_id"].take(match_indexes),
                "distance": distances.between(
                    query_matrix[query_indexes], candidate_matrix[match_indexes]
                ),
            }
        )

    block_matches = blocks.groupBy(
        "cell", "visitor_block", "resident_block"
    ).applyInArrow(search_block, "alerted_id string, acct_id string, distance double")
    rank = F.row_number().over(
        Window.partitionBy("alerted_id").orderBy("distance", "acct_id")
    )
    ranked = block_matches.select(
        "alerted_id", "acct_id", rank.alias("match_rank"), "distance"
    )
    return ranked.filter(F.col("match_rank") <= k)


def _sample_pivots(normal: Staged) -> np.ndarray:
    """Sample about ``2 * sqrt(n)`` distinct vectors from ``n`` accounts, capped at ``_MAX_PIVOTS``."""
    num_pivots = min(_MAX_PIVOTS, 2 * math.isqrt(normal.count))
    sample_key = seeded_hash("acct_id", "pivot", SEED)
    distinct = normal.rows.filter(F.col("copy_no") == 1)
    sampled = distinct.filter(
        among_lowest(distinct, sample_key, num_pivots, distinct.count())
    )
    return np.array(sorted(row.vector for row in sampled.select("vector").collect()))


def _nearest_cells(pivots: np.ndarray, num_cells: int) -> Column:
    @F.arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest = distances.find_nearest_neighbours(
            distances.to_matrix(vectors, _NUM_FEATURES), pivots, num_cells
        )
        return pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
        )

    return nearest_cells("vector")


def _assign_join_blocks(cell_assignments: DataFrame, block_rows: int) -> DataFrame:
    """Hash each row into one block on its own side of the join, and replicate it across the other side's blocks."""
    is_query = F.col(LABEL_COLUMN) == 1
    block_counts = cell_assignments.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("visitor_blocks"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("resident_blocks"),
    )
    blocks = cell_assignments.join(
        F.broadcast(block_counts.filter("visitor_blocks > 0 AND resident_blocks > 0")),
        "cell",
    )
    for side, is_own_side in (("visitor", is_query), ("resident", ~is_query)):
        num_blocks = F.col(f"{side}_blocks")
        own_block = F.array(F.pmod(F.xxhash64("acct_id"), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        blocks = blocks.withColumn(
            f"{side}_block",
            F.explode(F.when(is_own_side, own_block).otherwise(all_blocks)),
        )
    return blocks.drop("visitor_blocks", "resident_blocks")

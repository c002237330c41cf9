"""Exact top-k search by inner product, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into the same segments. Within a segment of n components, their squared distance is at least n times
the sum of the squared differences of their means and of their standard deviations. A lower bound on the distance is
an upper bound on the inner product, ``(|q|^2 + |x|^2 - distance^2) / 2``. The bound is refined from coarse to fine
segments; a pair is pruned once it cannot reach the query's current k-th best score, and only the remaining pairs are
scored, using integer arithmetic.

Queries and candidates are hash-partitioned into blocks, and each task searches one tile (a query block paired with a
candidate block). Neither side is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.grouping import get_num_groups
from riskloom.llm.words import concat_aranges

BLOCK_COMPONENTS = 1_000_000

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2_048
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantise(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both tables have a ``vec_id`` and a ``vector`` of integers. Ties go to the smaller id. Rows with a null id, vector
    or component are ignored. Shorter vectors, including empty ones, are zero-padded, and scores are clamped to the
    int64 range. Candidates are not deduplicated, and queries with the same id share one ranking. An empty table on
    either side gives an empty result.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    query_df = _filter_valid_vectors(queries).distinct()
    candidate_df = _filter_valid_vectors(candidates)
    query_blocks, candidate_blocks = (
        _get_num_blocks(df, block_components) for df in (query_df, candidate_df)
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        blocked_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        return blocked_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_tile(query_rows, candidate_rows, k, exclude_self)

    left = assign_tiles(
        query_df, "row", query_blocks, "column", candidate_blocks
    ).groupBy("row", "column")
    right = assign_tiles(
        candidate_df, "column", candidate_blocks, "row", query_blocks
    ).groupBy("row", "column")
    matches_df = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _get_num_blocks(vectors: DataFrame, block_components: int) -> int:
    num_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return get_num_groups(num_rows * (max_dim or 1), block_components)


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations at each resolution, from coarse to fine.

    Scaling by the square root of the segment length preserves norms, so two output rows give a lower bound on the
    original distance and an upper bound on the inner product. The dimension of ``vectors`` must be a multiple of 32.
    """
    levels = []
    for length in (32, 8, 2):
        segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return levels


def search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    dim = max(
        pc.max(pc.list_value_length(rows["vector"])).as_py() or 1
        for rows in (query_rows, candidate_rows)
    )
    queries = _to_matrix(query_rows, dim)
    candidates = _to_matrix(candidate_rows, dim)
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    levels = segment_statistics(candidates)
    max_norm = np.linalg.norm(levels[0], axis=1).max(initial=0)

    results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[offset : offset + _QUERY_BATCH_SIZE]
        batch_ids = query_ids[offset : offset + _QUERY_BATCH_SIZE]
        batch_levels = segment_statistics(batch)
        score_bounds = np.linalg.norm(batch_levels[0], axis=1) * max_norm
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(batch), -np.inf)
        # Start with small candidate batches, because nothing can be pruned until each query has k scores.
        start = 0
        while start < len(candidates):
            stop = start + min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE)
            q_idx, c_idx = prune_candidates(
                batch_levels, [level[start:stop] for level in levels], thresholds
            )
            is_allowed = (batch_ids[q_idx] != candidate_ids[start + c_idx]) | (
                not exclude_self
            )
            q_idx, c_idx, start = q_idx[is_allowed], start + c_idx[is_allowed], stop
            scores = _compute_exact_scores(
                batch,
                candidates,
                q_idx,
                c_idx,
                may_overflow=score_bounds.max() >= 2.0**62,
            )
            scored_pairs = np.stack([q_idx, candidate_ids[c_idx], scores])
            top_k, kth = _select_top_k(
                np.hstack([top_k, scored_pairs[:, scores >= thresholds[q_idx]]]), k
            )
            # The tolerance allows for floating-point rounding error in the bounds.
            thresholds[kth[0]] = np.where(
                kth[2] == _LOWEST, -np.inf, kth[2] - 1e-9 * score_bounds[kth[0]]
            )
        results.append(np.vstack([batch_ids[top_k[0]], top_k[1:]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def prune_candidates(
    queries: list[np.ndarray], candidates: list[np.ndarray], thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) indices whose upper bound meets the query's threshold at every resolution."""
    rows = np.arange(len(thresholds))
    columns = np.arange(len(candidates[0]))
    for query_stats, candidate_stats in zip(queries, candidates):
        # A finer bound is never looser, so the final mask also excludes every pair pruned earlier.
        mask = query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
    q_idx, c_idx = np.nonzero(mask[row_mask][:, column_mask])
    return rows[q_idx], columns[c_idx]


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), 32 * get_num_groups(dim, 32)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _compute_exact_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    q_idx: np.ndarray,
    c_idx: np.ndarray,
    may_overflow: bool,
) -> np.ndarray:
    scores = np.empty(len(q_idx), np.int64)
    batch_size = get_num_groups(2**16, queries.shape[1])
    for offset in range(0, len(q_idx), batch_size):
        batch = slice(offset, offset + batch_size)
        left = queries[q_idx[batch]]
        right = candidates[c_idx[batch]]
        if may_overflow:
            scores[batch] = (
                (left.astype(object) * right.astype(object))
                .sum(axis=1)
                .clip(_LOWEST, _HIGHEST)
            )
        else:
            scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores


def _select_top_k(scored_pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` pairs and its k-th best pair, given one (query, id, score) column per pair."""
    sorted_pairs = scored_pairs[
        :, np.lexsort((scored_pairs[1], ~scored_pairs[2], scored_pairs[0]))
    ]
    rank = concat_aranges(np.bincount(sorted_pairs[0]))
    return sorted_pairs[:, rank < k], sorted_pairs[:, rank == k - 1]

"""Tests that pruned top-k inner product search exactly matches brute-force search."""

import numpy as np
import pytest

from riskloom.errors import InputError
from riskloom.llm.queries import nearest_embeddings
from riskloom.llm.search import (
    quantise,
    segment_statistics,
    prune_candidates,
    top_inner_products,
)
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, create_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def run_search(spark, queries, candidates, k, **options):
    input_dfs = [
        with_conflicting_columns(create_df(spark, SCHEMA, rows))
        for rows in (queries, candidates)
    ]
    return sorted(map(tuple, top_inner_products(*input_dfs, k, **options).collect()))


def test_upper_bounds_tighten_per_level_and_prune_candidates():
    rng = np.random.default_rng(0)
    queries = rng.integers(-50, 50, (20, 64))
    candidates = rng.integers(-50, 50, (5_000, 64))
    levels = segment_statistics(queries), segment_statistics(candidates)
    bounds = [*(left @ right.T for left, right in zip(*levels)), queries @ candidates.T]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    query_indices, _ = prune_candidates(*levels, np.sort(bounds[-1])[:, -1] * 1.5)
    assert len(query_indices) < 0.05 * bounds[-1].size


@pytest.mark.parametrize(("width", "spread"), [(3, 2), (64, 60), (70, 1)])
def test_handles_ties_and_duplicate_vectors_across_blocks(spark, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (600, width))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-20))
    actual = run_search(spark, rows[::4], rows, 5, block_components=100 * width)
    assert actual == sorted(brute_force_top_k(rows[::4], rows, 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0]),
        (4, [-5]),
        (5, [3, 1, 9]),
        (6, [2**62, 2**62]),
        (7, [-(2**62), 1]),
    ]
    rows = [*valid_rows, valid_rows[0], (8, None), (9, [1, None]), (None, [1, 1])]
    assert run_search(spark, rows, rows, 20) == sorted(
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 20)
    )


def test_handles_empty_inputs_and_rejects_invalid_k(spark):
    rows = [(1, [1])]
    assert (
        run_search(spark, rows, [], 5)
        == run_search(spark, [], rows, 5)
        == run_search(spark, rows, rows, 5)
        == []
    )
    with pytest.raises(InputError):
        run_search(spark, rows, rows, 0)


def test_quantise_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.001, 0.0], [], None, [1.0, None], [NAN], [-INF], [1e38]]
    df = create_df(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    actual = [row[0] for row in df.select(quantise("embedding", 256)).collect()]
    assert actual == [[128, -1, 0], [], None, None, None, None, [2**63 - 1]]


def test_query_matches_reference_sql_on_sample_data(spark, large_dir):
    assert_same_rows(
        nearest_embeddings(spark, large_dir).toArrow(),
        run_reference_sql("nearest_embeddings", large_dir),
    )

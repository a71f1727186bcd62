"""Test that block-max search returns the same results as brute-force search."""

import math
import random

import numpy as np
import pytest

from postloom.llm import queries, sql
from postloom.llm.block_search import BlockIndex, quantise_embeddings, top_k_search
from tests.compare import assert_same_rows, run_sql


def create_vectors_df(spark, rows):
    """Create a DataFrame of vectors, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.selectExpr("*", "0 AS score", "0 AS tile", "0 AS rank")


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in dict(query_rows).items():
        if query_id is not None and query is not None:
            scored = sorted(
                (-sum((x or 0) * (y or 0) for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
                if vec_id not in (None, query_id) and vector is not None
            )
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1):
                yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("largest", [1, 3000, 10**9])
def test_matches_brute_force_on_ties_and_edge_cases_across_tiles(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n - 20, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(150)
    ]
    rows += [
        rows[0],
        (None, [9] * 4),
        (200, None),
        (201, []),
        (202, [1, None]),
        (203, [1] * 5000),
    ]
    result_df = top_k_search(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows),
        5,
        block_size=4,
        tile_rows=60,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows, 5))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_vectors_df(spark, [(1, [2**62]), (2, [-4])])
    empty_df = create_vectors_df(spark, [])
    assert_same_rows(
        top_k_search(df, df, 5), [(1, 1, 2, 1 - 2**63), (2, 1, 1, 1 - 2**63)]
    )
    assert (
        top_k_search(df, empty_df, 5).collect()
        == top_k_search(empty_df, df, 5).collect()
        == []
    )


def test_prunes_blocks_below_kth_score():
    centroids = np.repeat(np.eye(50) * 100, 64, axis=0)
    vectors = centroids + np.random.default_rng(0).integers(-3, 4, centroids.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors, block_size=16)
    ids, _ = index.search(vectors[700], own_id=-1, k=5)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[700], kind="stable")[:5].tolist()
    )
    assert index.blocks_scored <= 4


def test_only_finite_embeddings_are_quantised(spark):
    embeddings = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert_same_rows(quantise_embeddings(df), [(0, [128, -1]), (1, [])])


def test_matches_duckdb_on_generated_embeddings(spark, data_dir):
    expected = run_sql(data_dir, sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)

"""Tests for the pivot-distance index against brute-force nearest-neighbor search."""

import numpy as np

from tallycast.llm import queries
from tallycast.llm.pivot_index import build_index, plan_search, quantize, search
from tallycast.runtime import small_frame
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm import corpus

SCHEMA = "vec_id long, vector array<long>"


def reference_nearest_neighbors(
    vectors: dict, query_vectors: dict, k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def test_search_handles_ties_duplicates_unequal_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 4)) * rng.integers(1, 4, (900, 1))
    matrix[::3] = [5, 5, 0, -5]
    vectors = dict(enumerate(matrix.tolist())) | {
        -1: [0] * 4,
        -2: [],
        -3: [9],
        -4: [1] * 6,
    }
    invalid_rows = [(None, [1] * 4), (1000, None), (1001, [1, None, 1, 1])]
    rows = [*vectors.items(), *invalid_rows, (1, vectors[1]), (2, [99] * 4)]
    df = corpus.with_conflicting_columns(
        small_frame(spark, rows, SCHEMA), "pivot", "score"
    )
    result_df = search(
        build_index(df, pivots=3, segment_rows=300), df.filter("vec_id < 60"), 7
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id < 60
    }
    assert_same_rows(
        rows_of(result_df), reference_nearest_neighbors(vectors, query_vectors, 7)
    )


def test_search_prunes_distant_segments(spark):
    rng = np.random.default_rng(2)
    matrix = 1000 * np.eye(8, dtype=int).repeat(150, axis=0) + rng.integers(
        -30, 30, (1200, 8)
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = small_frame(spark, vectors.items(), SCHEMA)
    index = build_index(df, pivots=24, segment_rows=40)
    query_df = df.filter("vec_id < 20")
    _, segment_scans = plan_search(index, query_df, 5)
    assert segment_scans.count() < index.segments.count() / 3
    expected = reference_nearest_neighbors(
        vectors, {n: vectors[n] for n in range(20)}, 5
    )
    assert_same_rows(rows_of(search(index, query_df, 5)), expected)


def test_search_handles_fewer_than_k_vectors_and_dot_products_beyond_double_precision(
    spark,
):
    vectors = {1: [2**30 + 1, 1], 2: [2**30 + 1, 0], 3: [2**30 + 1, 2]}
    df = small_frame(spark, vectors.items(), SCHEMA)
    result_df = search(build_index(df), df, 5)
    assert_same_rows(
        rows_of(result_df), reference_nearest_neighbors(vectors, vectors, 5)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_null_values(spark):
    embeddings = [
        [0.5, -0.001, 1.0],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
    ]
    df = small_frame(spark, zip(embeddings), "embedding array<float>")
    assert rows_of(df.select(quantize("embedding"))) == [
        ([128, -1, 256],),
        *[(None,)] * 4,
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, data_root):
    columns, expected = run_sql(data_root / "sf0.1", queries.NEAREST_VECTORS_SQL)
    result_df = queries.nearest_vectors(spark, str(data_root / "sf0.1"))
    assert result_df.columns == columns
    assert_same_rows(rows_of(result_df), expected)

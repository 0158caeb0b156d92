import math

import numpy as np
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, table
from wattmill.llm.pivot_search import PivotIndex, quantize, search_shell

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_matches_brute_force_with_clusters_ties_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-60, 60, (12, 4))[rng.integers(12, size=900)] + rng.integers(
        -3, 4, (900, 4)
    )
    points[::3], points[1::50] = points[0], 0
    points[2::100] *= 3
    vectors = list(enumerate(points.tolist(), -100))
    index = PivotIndex.build(
        table(spark, VECTOR_SCHEMA, vectors), sample_rows=300, shell_rows=40
    )
    shell_sizes = [len(row.ids) // 8 for row in index.shells.collect()]
    assert sum(shell_sizes) == 900 and max(shell_sizes) <= 40
    assert_same_rows(
        index.search(table(spark, VECTOR_SCHEMA, vectors[::7]), 9),
        list(brute_force_top_k(vectors[::7], vectors, 9)),
    )


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [(vec_id, [10**9 + 1, vec_id % 3, -vec_id]) for vec_id in range(12)]
    vectors_df = table(spark, VECTOR_SCHEMA, vectors)
    assert_same_rows(
        PivotIndex.build(vectors_df, shell_rows=4).search(vectors_df, 3),
        list(brute_force_top_k(vectors, vectors, 3)),
    )


def test_each_shell_uses_narrowest_integer_dtype(spark):
    boundary_values = [127, -127, 128, -129, 32_767, 32_768]
    vectors = [(vec_id, [value, 1]) for vec_id, value in enumerate(boundary_values)]
    vectors_df = table(spark, VECTOR_SCHEMA, vectors)
    index = PivotIndex.build(vectors_df, shell_rows=1)
    assert [
        len(row.vectors) // 2 for row in index.shells.orderBy("shell").collect()
    ] == [1, 1, 2, 2, 2, 4]
    assert_same_rows(
        index.search(vectors_df, 2), list(brute_force_top_k(vectors, vectors, 2))
    )


def test_distant_annuli_are_pruned(monkeypatch):
    angles = np.linspace(0, np.pi, 800)
    ids = np.arange(800)
    vectors = (np.column_stack([np.cos(angles), np.sin(angles)]) * 10**6).astype(
        np.int64
    )
    query_counts = []
    monkeypatch.setattr(
        np,
        "matmul",
        lambda queries, annulus: query_counts.append(len(queries)) or queries @ annulus,
    )
    hits = search_shell(
        ids[[350]],
        vectors[[350]],
        np.array([-(2**63)]),
        ids,
        vectors,
        vectors[0] * 1.0,
        3,
    )
    assert set(hits["vec_id"].to_pylist()) == {349, 350, 351} and sum(query_counts) == 1


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.01]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [0.25]),
        (4, []),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 0.0]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
    )
    vectors_df = embeddings_df.withColumns(
        {"vector": quantize(col("embedding"), 4), "score": lit("x"), "pivot": lit(1)}
    )
    vectors = [(1, [2, -1]), (2, [4, 4]), (3, [1]), (4, [])]
    assert_same_rows(
        PivotIndex.build(vectors_df).search(vectors_df, 20),
        list(brute_force_top_k(vectors, vectors, 20)),
    )
    assert PivotIndex.build(vectors_df.limit(0)).search(vectors_df, 20).count() == 0

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import queries
from roadpulse.llm.neighbours import build_index, recall, search
from roadpulse.operators.frames import create_small_df

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_ids, k):
    scores = vectors[query_ids].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_ids = np.argsort(-scores, kind="stable")[:, :k]
    return {
        (q, v): scores[row, v]
        for row, q in enumerate(query_ids)
        for v in top_ids[row].tolist()
    }


def table(spark, vectors):
    return create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)


def assert_recall(actual, expected):
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.99 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )


@pytest.mark.parametrize("shape", ["sphere", "tight clusters", "uneven lengths"])
def test_recall_against_brute_force_across_tiles(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 48))
    if shape == "tight clusters":
        vectors = 0.05 * vectors + rng.standard_normal((7, 48))[np.arange(2000) % 7] + 3
    if shape == "uneven lengths":
        vectors *= np.exp(3 * rng.standard_normal((2000, 1)))
    vectors = vectors.astype(np.float32)
    embeddings_df = table(spark, vectors)
    actual = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 2 = 0"),
        k=10,
        tile_rows=700,
    )
    assert_recall(
        actual.collect(), brute_force_top_k(vectors, list(range(0, 2000, 2)), 10)
    )


def test_high_recall_depends_on_error_bound(spark):
    embeddings_df = table(spark, np.random.default_rng(2).standard_normal((1500, 64)))
    index = build_index(embeddings_df, bits=64)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert {len(row.code) for row in index.rows.collect()} == {8}
    exact, bounded, unbounded = (
        search(index, query_df, 5, width) for width in (np.inf, 3.0, -3.0)
    )
    assert recall(unbounded, exact) < 0.9 < 0.99 < recall(bounded, exact)


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (3, [2, 1]),
        (2, [2, 1]),
        (1, [4]),
        (4, [-(2.0**127), 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, nan], [-inf, 1]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    vectors = create_small_df(spark, rows, SCHEMA).withColumns(
        {"code": F.lit(1), "score": F.lit(2)}
    )
    actual = search(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id >= 10"), k=20
    )
    expected = [(0, 1, 1, 4), (0, 2, 2, 4), (0, 3, 3, 4), (0, 4, 4, -(2**127))]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_small_df(spark, rows, SCHEMA)
    assert search(build_index(vectors), vectors, k=3).collect() == []


def test_query_recall_against_brute_force(spark, small_fleet):
    rows = (
        queries.read_table(spark, small_fleet, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    expected = brute_force_top_k(vectors, list(range(0, len(rows), 20)), 20)
    assert_recall(queries.nearest_embeddings(spark, small_fleet).collect(), expected)

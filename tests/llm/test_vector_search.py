import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.llm.corpus import embeddings, with_conflicting_columns
from tierfolio.llm import vectors
from tierfolio.llm.permutation_index import InvertedFiles, PermutationIndex
from tierfolio.llm.threshold_search import SortedLists, exact_top_k

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [2.0, 1.0]),
    (1, [2.0, 1.0]),
    (2, [2.0, 1.0]),
    (3, [-1.0]),
    (4, [0.0, -0.0]),
    (5, None),
    (6, [9.0, None]),
    (7, [9.0, math.nan]),
    (8, [math.inf, 9.0]),
    (None, [9.0, 9.0]),
    (9, []),
]


def brute_force_top_k(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        neighbors = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        results += [
            (query_id, rank, row, scores[row])
            for rank, row in enumerate(neighbors, start=1)
        ]
    return results


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=40),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 4),
)
def test_threshold_algorithm_is_exact_with_ties(matrix, k):
    for submatrix in (matrix, matrix[:, :2]):
        rows, scores, _ = SortedLists(submatrix).top(
            submatrix[0], k, np.arange(len(submatrix)) == 0
        )
        assert list(zip(rows, scores)) == [
            row[2:] for row in brute_force_top_k(submatrix, [0], k)
        ]


def test_threshold_algorithm_stops_early():
    matrix = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    *_, num_scored = SortedLists(matrix).top(
        np.array([5, -3, 2]), 5, np.zeros(len(matrix), bool)
    )
    assert num_scored < len(matrix) / 2


def test_exact_search_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    matrix = np.random.default_rng(1).normal(size=(600, 8))
    matrix[::3] = matrix[0]
    df = embeddings(spark, matrix.tolist())
    results = exact_top_k(df.filter("vec_id % 10 = 0"), df, shard_rows=100).collect()
    expected = brute_force_top_k(
        np.floor(256 * matrix).astype(int), range(0, 600, 10), 5
    )
    assert sorted(map(tuple, results)) == expected


def test_exact_search_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        embeddings(spark, [*EDGE_CASE_VECTORS, (10, [1e300, 0.0])]), "rank", "score"
    )
    result_df = exact_top_k(df.filter("vec_id IN (0, 5, 7)"), df, k=9, scale=2).orderBy(
        "rank"
    )
    expected = [(10, 2**63 - 1), (1, 8), (2, 8), (4, 0), (9, 0), (3, -4)]
    assert [(row.vec_id, row.score) for row in result_df.collect()] == expected
    assert (
        exact_top_k(df, df.limit(0)).isEmpty()
        and exact_top_k(df.limit(0), df).isEmpty()
    )


def test_inverted_files_compute_footrule_distance():
    permutations = np.argsort(np.random.default_rng(2).random((50, 12)))
    positions = np.minimum(np.argsort(permutations), 5)
    distances = InvertedFiles(permutations[:, :5], 12).footrule(permutations[0, :5])
    assert distances.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()


@pytest.mark.parametrize(
    ("spread", "offset"),
    [(0, 0), (0.5, 0), (0.2, 1)],
    ids=["unit", "any length", "one cone"],
)
def test_recall_against_brute_force(spark, spread, offset):
    rng = np.random.default_rng(3)
    matrix = rng.normal(offset, size=(8000, 32))
    matrix *= rng.lognormal(0, spread, (8000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[1::3] = matrix[0]
    matrix[2::6] = matrix[2] + rng.normal(0, 1e-3, matrix[2::6].shape)
    df = embeddings(spark, matrix.tolist())
    results = (
        PermutationIndex.build(df)
        .search(df.filter("vec_id % 100 = 0"), shard_rows=4000)
        .collect()
    )
    exact_pairs = {
        row[::2] for row in brute_force_top_k(matrix, range(0, 8000, 100), 20)
    }
    assert len(results) == len(exact_pairs)
    assert len(
        {(row.query_id, row.vec_id) for row in results} & exact_pairs
    ) >= 0.95 * len(exact_pairs)
    assert [row.score for row in results] == pytest.approx(
        [matrix[r.query_id] @ matrix[r.vec_id] for r in results]
    )


def test_permutation_index_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_VECTORS), "nearest", "score"
    )
    index = PermutationIndex.build(df)
    results = (
        index.search(df.filter("vec_id IN (0, 4, 5, 7)")).orderBy("rank").collect()
    )
    assert list(map(tuple, results)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert index.search(df.limit(0)).isEmpty()
    assert PermutationIndex.build(df.limit(0)).search(df).isEmpty()

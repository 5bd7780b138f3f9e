"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorward.llm import jobs
from doorward.llm.neighbours import KdTree, find_nearest_neighbours
from doorward.sources.literals import create_literal_df
from tests.support import collect_tuples


def table(spark, rows):
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    return vectors_df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("vector", "point", "cell", "rank", "score")),
    )


def brute_force(vectors, query_ids, k=10):
    """Return each query's exact k nearest neighbours as `(query_id, rank, vec_id, score)`, given vectors keyed by ID."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(float)
    expected = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[ids == query_id]) ** 2).sum(axis=1))
        top_k = [
            index for index in np.lexsort((ids, distances)) if ids[index] != query_id
        ][:k]
        expected += [
            (query_id, rank, ids[index], distances[index])
            for rank, index in enumerate(top_k, 1)
        ]
    return expected


def compute_recall(actual, vectors, query_ids):
    expected = brute_force(vectors, query_ids)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        query, neighbour = (
            np.array(vectors[key], np.float32).astype(float)
            for key in (query_id, vec_id)
        )
        assert score == pytest.approx(np.linalg.norm(query - neighbour), rel=1e-12)
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_across_many_cells_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(3000, 24))
        + 3 * rng.normal(size=(6, 24))[rng.integers(6, size=3000)]
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    actual = collect_tuples(
        find_nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 10 = 0"),
            cell_rows=100,
            sample_rows=400,
        )
    )
    assert compute_recall(actual, vectors, range(0, 3000, 10)) >= 0.95
    assert [row[2:] for row in actual if row[0] == 30] == [
        (vec_id, 0.0) for vec_id in range(0, 30, 3)
    ]


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert (
        compute_recall(
            collect_tuples(jobs.nearest_embeddings(spark, sample_dir)),
            vectors,
            query_ids,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [1.0, -3.0]),
        (3, [3e38, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0, 4.0, 0.0]),
        (6, [7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows)
    actual = collect_tuples(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3, 5)")
        )
    )
    assert actual == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, pytest.approx(3e38)),
        (4, 1, 5, 4.0),
    ]


def test_radius_search_returns_all_matching_leaves_and_prunes_distant_ones():
    points = np.random.default_rng(2).normal(size=(2000, 3))
    tree, leaves = KdTree.build(points, 6)
    rows, cells = tree.cells_within(points[:50], np.full(50, 0.3**2))
    for row in range(50):
        in_radius = np.linalg.norm(points - points[row], axis=1) <= 0.3
        assert {
            64 + leaf for leaf, members in enumerate(leaves) if in_radius[members].any()
        } <= set(cells[rows == row])
    assert len(cells) < 50 * 8

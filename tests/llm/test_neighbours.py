"""Test nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from larderlake.llm import neighbours
from larderlake.llm.kmeans_tree import KMeansTree
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def embeddings(spark, rows):
    vec_ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(vec_ids),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def exact_nearest_neighbours(vectors: np.ndarray, step: int, k: int = 5) -> list[tuple]:
    vectors, results = vectors.astype(float), []
    norms = np.linalg.norm(vectors, axis=1)
    for query_id in range(0, len(vectors), step):
        cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            i for i in np.argsort(-cosines, kind="stable").tolist() if i != query_id
        ]
        results += [
            (query_id, rank, i, cosines[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        ]
    return results


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate loosely clustered vectors, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 12)) + rng.normal(size=(30, 12)).repeat(100, axis=0)
    points[1::3] = points[1]
    return points.astype(np.float32)


@pytest.fixture(scope="module")
def indexed(spark, vectors):
    df = embeddings(spark, enumerate(vectors))
    index = neighbours.build_index(df, sample_rows=1500, leaf_rows=16)
    return index, df.filter("vec_id % 10 = 0")


def test_calibrated_search_meets_target_recall_with_few_leaf_visits(indexed, vectors):
    index, queries_df = indexed
    calibration = neighbours.calibrate(index, queries_df, 5, probes=150)
    actual = {
        row[::2]
        for row in collect_tuples(
            neighbours.search(index, queries_df, 5, calibration.visits)
        )
    }
    expected = {row[::2] for row in exact_nearest_neighbours(vectors, 10)}
    assert index.leaf_sizes.sum() == len(vectors) and len(actual) == len(expected)
    assert calibration.recall >= 0.95 and len(actual & expected) >= 0.9 * len(expected)
    assert calibration.visits < len(index.leaf_sizes) / 3


def test_exhaustive_search_is_exact_with_ties_and_partitioned_inputs(indexed, vectors):
    index, queries_df = indexed
    result_df = neighbours.search(
        index, queries_df, 5, 10**6, block_rows=400, lane_queries=120
    )
    assert_same_rows(result_df, exact_nearest_neighbours(vectors, 10))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [(0, [3, 0]), (0, [3, 0]), (1, [0, 2]), (2, [-1, 0]), (None, [1, 1])]
    rows = with_clashing_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=3)])
    )
    index = neighbours.build_index(rows, leaf_rows=1)
    result_df = neighbours.search(index, rows.filter("vec_id != 2"), 5, visits=1)
    assert_same_rows(
        result_df, [(0, 1, 1, 0.0), (0, 2, 2, -1.0), (1, 1, 0, 0.0), (1, 2, 2, 0.0)]
    )


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree(unit_vectors, branching=4, leaf_rows=20)
    for vector, leaf in zip(unit_vectors[:20], tree.leaves_of(unit_vectors[:20])):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )

"""Tests comparing k-means tree nearest-neighbour search with brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import read_rows, with_clashing_columns
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.llm.queries import nearest_embeddings
from tickloom.llm.vector_index import KMeansTree, TreeConfig, VectorIndex


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def check_and_compute_recall(result_df, points: np.ndarray, query_ids: range) -> float:
    """Validate ranks, ordering and exact distances, and return recall@10."""
    rows_by_query = defaultdict(list)
    hits = 0
    points = points.astype(float)
    for row in result_df.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            distances[ids], rel=1e-12, abs=0
        )
        assert ids == sorted(set(ids), key=lambda vec_id: (distances[vec_id], vec_id))
        hits += np.isin(ids, np.argsort(distances, kind="stable")[:10]).sum()
    return hits / (10 * len(query_ids))


def test_best_bin_first_starts_at_query_leaf_and_visits_all_leaves():
    points = np.random.default_rng(0).normal(size=(2000, 8))
    tree = KMeansTree.fit(points, branching=4, leaf_points=40)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 40
    for point, leaf in zip(points[:20], leaves):
        visit_order = list(tree.best_bins(point))
        assert (
            visit_order[0] == leaf and sorted(visit_order) == np.unique(leaves).tolist()
        )


@pytest.mark.parametrize(("target", "low", "high"), [(0.96, 0.93, 1), (0.5, 0.45, 0.9)])
def test_recall_tracks_target_beyond_calibration_sample(spark, target, low, high):
    points = np.random.default_rng(1).normal(size=(6000, 24)).astype(np.float32)
    df = make_vectors_df(spark, list(enumerate(points.tolist())))
    options = {"target_recall": target, "leaf_rows": 40, "calibration_queries": 60}
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), **options)
    assert (
        low <= check_and_compute_recall(result_df, points, range(0, 6000, 20)) <= high
    )


def test_leaf_size_is_bounded_when_data_far_exceeds_sample(spark):
    points = np.random.default_rng(3).normal(size=(12_000, 4)).astype(np.float32)
    df = make_vectors_df(spark, list(enumerate(points.tolist()))).select(
        "vec_id", "embedding"
    )
    index = VectorIndex(
        df, TreeConfig(branching=4, leaf_rows=20, block_rows=40, sample_rows=64)
    )
    assignments = index.rows.select("vec_id", "cell", "leaf").collect()
    assert len(index.tiers) >= 2
    assert sorted(row.vec_id for row in assignments) == list(range(12_000))
    assert max(Counter(row[1:] for row in assignments).values()) < 200


@pytest.mark.parametrize(("target", "low", "high"), [(0.96, 0.93, 1), (0.5, 0.45, 0.9)])
def test_recall_tracks_target_with_multi_tier_index(spark, target, low, high):
    points = np.random.default_rng(4).normal(size=(6000, 12)).astype(np.float32)
    df = make_vectors_df(spark, list(enumerate(points.tolist())))
    options = {
        "target_recall": target,
        "leaf_rows": 20,
        "block_rows": 100,
        "sample_values": 0,
    }
    result_df = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), **options)
    assert (
        low <= check_and_compute_recall(result_df, points, range(0, 6000, 10)) <= high
    )


def test_large_clusters_of_duplicate_and_near_duplicate_vectors_are_tiled(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 6))
    points[::3], points[1::3] = points[0], 1000 + 1e-3 * points[1::3]
    points = points.astype(np.float32)
    df = make_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), target_recall=1, block_rows=40
    )
    assert check_and_compute_recall(result_df, points, range(0, 900, 5)) == 1


def test_invalid_vectors_are_excluded(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_vectors_df(spark, vectors + list(enumerate(invalid, 10)))
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_single_vector_has_no_neighbours(spark):
    df = make_vectors_df(spark, [(0, [1.0])])
    assert nearest_neighbours(df, df).collect() == []


def test_query_meets_recall_target(spark, sample_corpus):
    rows = sorted(read_rows(sample_corpus, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    assert (
        check_and_compute_recall(
            nearest_embeddings(spark, sample_corpus), points, range(0, len(rows), 100)
        )
        >= 0.9
    )

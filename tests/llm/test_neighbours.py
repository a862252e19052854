import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockflow.llm import neighbours, queries
from stockflow.llm.centroids import Centroids
from stockflow.llm.neighbours import IndexSettings, build_index, measure_recall, search
from tests.llm.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_id, k=10):
    return sorted(
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows = sorted(queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect())
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for _, vec_id in brute_force_knn(vectors, query_id)
    }
    assert len(rows) == len(ground_truth) and len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score))
    assert [row.score for row in rows] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in rows], 1e-14
    )


def test_posting_lists_are_balanced_and_few_are_probed_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8)) * 10
    vectors = centres[rng.zipf(1.5, 6000) % 20] + rng.normal(size=(6000, 8))
    centroids = Centroids.fit(
        vectors, lists=100, replicas=6, closure=1.1, k=10, recall=0.98
    )
    assignments = centroids.lists_to_store(vectors)
    assert np.bincount(assignments[:, 0]).max() < 4 * 6000 / len(centroids.points)
    assert 1.1 < (assignments >= 0).sum() / 6000 < 4

    scanned_fractions, recalls = [], []
    for query in vectors[:100] + rng.normal(size=(100, 8)) / 4:
        is_scanned = np.isin(assignments, centroids.lists_to_read(query)).any(axis=1)
        scanned_fractions.append(is_scanned.mean())
        recalls.append(
            is_scanned[np.linalg.norm(vectors - query, axis=1).argsort()[:10]].mean()
        )
    assert np.mean(scanned_fractions) < 0.25 and np.mean(recalls) >= 0.9


def test_splits_list_skewed_by_duplicate_vectors_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_VECTORS", 50)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 8)
    points = np.random.default_rng(2).normal(size=(600, 4)).tolist()
    vectors_df = make_df(
        spark, [(n, points[n if n % 3 else 0]) for n in range(600)], VECTORS_SCHEMA
    )
    index = build_index(vectors_df, IndexSettings(list_size=32))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    results = sorted(search(index, queries_df).where("query_id IN (0, 60)").collect())
    assert [(row.vec_id, row.score) for row in results] == [
        (n, 0) for n in (*range(3, 33, 3), *range(0, 30, 3))
    ]
    assert measure_recall(index, queries_df) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [0.0, 1.0]),
        (2, [3.0, 5.0]),
        (2, [3.0, 5.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 3.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    results_df = search(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (2, 3)")
    )
    assert sorted(results_df.collect()) == [(1, 1, 3, 2.0), (1, 2, 2, 5.0)]
    assert search(build_index(make_df(spark, [], VECTORS_SCHEMA)), vectors_df).isEmpty()

import math
from collections import defaultdict

import numpy as np
import pytest
from tallydock.llm.centroid_graph import CentroidGraph
from tallydock.llm.queries import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_id: int, k: int = 20) -> list[tuple]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    scores = np.cumsum(
        np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id], axis=1
    )[:, -1]
    return [(ids[i], scores[i]) for i in np.lexsort((ids, -scores))[:k]]


def recall(result_df, vectors: dict) -> float:
    """Check each row's rank and exact score, then return the mean recall against brute-force search."""
    hits_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    assert set(hits_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    recalls = []
    for query_id, hits in hits_by_query.items():
        assert len(hits) == 20
        assert hits == brute_force_neighbours(
            {vec_id: vectors[vec_id] for vec_id in [query_id, *dict(hits)]}, query_id
        )
        recalls.append(
            len(set(hits) & set(brute_force_neighbours(vectors, query_id))) / 20
        )
    return np.mean(recalls)


def make_clustered_vectors(count: int, dimensions: int = 8) -> dict:
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, dimensions))[rng.integers(40, size=count)]
    points += rng.normal(0, 0.3, points.shape)
    return dict(
        enumerate(
            (points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
    )


def test_graph_finds_nearest_centroids_and_prunes_by_distance_ratio():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8000, 6))
    graph = CentroidGraph.fit(points, 250)
    distances = ((points[:, None] - graph.centroids) ** 2).sum(2)
    assignments = graph.closure(points, 4, 1.0)
    assert np.mean(assignments.centroid == distances.argmin(1)) > 0.98
    assert np.bincount(assignments.centroid).max() < 2.5 * 8000 / 250
    within_ratio = distances[:100] <= 3 * distances[:100].min(1, keepdims=True)
    candidates = graph.search(points[:100], 8, 3.0)
    assert (
        within_ratio[candidates.point, candidates.centroid].sum()
        > 0.98 * within_ratio.sum()
        and len(candidates.point) < 100 * 250 / 4
    )

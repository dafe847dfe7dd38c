"""Balanced clustering and a proximity graph for approximate nearest-neighbour search over the centroids."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallydock.llm.batches import rank_within_runs

_NUM_NEAREST_EDGES = 12
_VALUES_PER_BATCH = 2**17


class Nearby(NamedTuple):
    """Nearest-centroid search results for a batch of points, sorted by point and then by squared distance."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def where(self, selector: np.ndarray) -> "Nearby":
        """Return the entries selected by a boolean mask or an index array."""
        return Nearby(*(column[selector] for column in self))

    @property
    def ratio(self) -> np.ndarray:
        """Each squared distance divided by the squared distance to the point's nearest centroid."""
        distance = self.distance + 1e-30
        return distance / distance[np.searchsorted(self.point, self.point)]


@dataclass(frozen=True)
class CentroidGraph:
    """A directed graph over centroids, where ``links[i]`` is the adjacency list of centroid ``i``."""

    centroids: np.ndarray
    links: np.ndarray

    @property
    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Plain arrays to broadcast. Unlike tasks, broadcasts pickle classes by reference, and executors may lack this class."""
        return self.centroids, self.links

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Split the points into equal-sized clusters and build a graph over their centroids.

        Each centroid links to its nearest neighbours and to the centroids 1, 4, 16, ... positions later in
        split order. These long-range edges reach increasingly distant centroids and keep the graph connected.
        """
        centroids = np.array(
            _fit_balanced_centroids(points, num_clusters, np.random.default_rng(0))
        )
        half_squared_norms = (centroids**2).sum(1) / 2
        batches = np.array_split(centroids, -(-num_clusters // 256))
        nearest_edges = np.concatenate(
            [
                np.argsort(half_squared_norms - batch @ centroids.T)[
                    :, 1 : _NUM_NEAREST_EDGES + 1
                ]
                for batch in batches
            ]
        )
        long_range_edges = (
            np.arange(num_clusters)[:, None]
            + 4 ** np.arange((num_clusters.bit_length() + 1) // 2)
        ) % num_clusters
        return cls(centroids, np.hstack([nearest_edges, long_range_edges]))

    def search(
        self, points: np.ndarray, min_neighbours: int, ratio: float = 1.0
    ) -> Nearby:
        """Find each point's ``min_neighbours`` nearest centroids, plus any within ``ratio`` times the smallest squared distance.

        The search is vectorised across points. Each iteration expands the centroids that were just added to
        a point's results, and the search stops when no results change.
        """
        num_centroids = len(self.centroids)
        visited = np.zeros(len(points) * num_centroids, bool)
        results = Nearby(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        frontier = np.arange(len(points)) * num_centroids
        while len(frontier):
            visited[frontier] = True
            point_ids, centroid_ids = np.divmod(frontier, num_centroids)
            num_previous = len(results.point)
            candidates = (
                point_ids,
                centroid_ids,
                self._distances(points, point_ids, centroid_ids),
            )
            results = Nearby(*map(np.concatenate, zip(results, candidates)))
            order = np.argsort(results.distance)
            order = order[
                np.argsort(
                    results.point[order].astype(np.min_scalar_type(len(points))),
                    kind="stable",
                )
            ]
            results = results.where(order)
            keep_mask = (rank_within_runs(results.point) < min_neighbours) | (
                results.ratio <= ratio
            )
            new_results = results.where(keep_mask & (order >= num_previous))
            results = results.where(keep_mask)
            neighbours = (
                new_results.point[:, None] * num_centroids
                + self.links[new_results.centroid]
            ).ravel()
            neighbours = np.sort(neighbours[~visited[neighbours]])
            frontier = neighbours[np.diff(neighbours, prepend=-1) > 0]
        return results

    def closure(self, points: np.ndarray, replicas: int, ratio: float) -> Nearby:
        """Assign each point to its nearest centroid, and boundary points to up to ``replicas`` centroids within ``ratio``."""
        results = self.search(points, 2 * replicas)
        return results.where(
            (rank_within_runs(results.point) < replicas) & (results.ratio <= ratio)
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's approximate nearest centroid."""
        results = self.search(points, _NUM_NEAREST_EDGES // 2)
        return results.centroid[rank_within_runs(results.point) == 0]

    def _distances(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(point_ids))
        batch_size = max(1, _VALUES_PER_BATCH // points.shape[1])
        for start in range(0, len(point_ids), batch_size):
            batch = slice(start, start + batch_size)
            diffs = points.take(point_ids[batch], 0)
            diffs -= self.centroids.take(centroid_ids[batch], 0)
            distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
        return distances


def _fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run bisecting k-means, splitting the points in proportion to the number of clusters on each side."""
    if num_clusters == 1:
        return [points.mean(0)]
    num_left_clusters = num_clusters // 2
    split_index = len(points) * num_left_clusters // num_clusters
    direction = points[rng.integers(len(points))] - points.mean(0)
    for _ in range(6):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(0) - left.mean(0)
    return _fit_balanced_centroids(
        left, num_left_clusters, rng
    ) + _fit_balanced_centroids(right, num_clusters - num_left_clusters, rng)

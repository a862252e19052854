"""In-memory part of the vector index: balanced centroids, their proximity graph, and posting list selection."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

_BRANCHING_FACTOR = 16
_BLOCK_ROWS = 512
_TUNING_QUERIES = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return np.maximum(squared_norms - 2 * left @ right.T, 0)


@dataclass(frozen=True)
class Centroids:
    """One centroid per posting list, with ``links`` holding the adjacency lists of their proximity graph.

    A vector is stored in up to ``replicas`` lists whose centroids are within ``closure`` times the distance to its
    nearest centroid. A query reads at most ``probes`` lists, within ``ratio`` times the distance to its nearest one.
    """

    points: np.ndarray
    links: tuple[np.ndarray, ...]
    replicas: int
    closure: float
    probes: int = 1
    ratio: float = 1.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        replicas: int,
        closure: float,
        k: int,
        recall: float,
    ) -> Centroids:
        """Cluster a shuffled sample of distinct vectors and tune the search parameters on it to reach ``recall``."""
        n_held_out = min(_TUNING_QUERIES, len(sample) // 4)
        points = _fit_balanced_centroids(
            sample[n_held_out:], lists, np.random.default_rng(0)
        )
        untuned = cls(points, _build_neighbourhood_graph(points), replicas, closure)
        # Training vectors lie closer to their centroids than unseen ones, so tune on held-out and training queries.
        trials = [
            untuned._needed(sample, start, n_held_out, k, recall)
            for start in (0, n_held_out)
            if n_held_out
        ]
        probes, ratio = np.max(trials, axis=0) if trials else (len(points), np.inf)
        return replace(untuned, probes=int(probes), ratio=float(ratio))

    def lists_to_store(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's posting list ids, padded with -1. Only vectors near a cluster boundary have several."""
        assignments = []
        for start in range(0, len(vectors), _BLOCK_ROWS):
            nearest, distances = _find_nearest(
                vectors[start : start + _BLOCK_ROWS], self.points, self.replicas
            )
            assignments.append(
                np.where(distances <= self.closure**2 * distances[:, :1], nearest, -1)
            )
        return np.concatenate(assignments).astype(np.int32)

    def lists_to_read(self, query: np.ndarray) -> np.ndarray:
        """Return the posting list ids to probe, found by best-first graph search and pruned by distance ratio."""
        beam_width = 2 * self.probes + 16
        visited = np.zeros(len(self.points), bool)
        frontier, best, new_nodes = [], [], np.array([0])
        while True:
            visited[new_nodes] = True
            for distance, node in zip(
                np.linalg.norm(self.points[new_nodes] - query, axis=1).tolist(),
                new_nodes.tolist(),
            ):
                if len(best) < beam_width or distance < -best[0][0]:
                    heapq.heappush(frontier, (distance, node))
                    (heapq.heappush if len(best) < beam_width else heapq.heapreplace)(
                        best, (-distance, node)
                    )
            if not frontier or frontier[0][0] > -best[0][0]:
                break
            neighbours = self.links[heapq.heappop(frontier)[1]]
            new_nodes = neighbours[~visited[neighbours]]
        neg_distances, nodes = np.array(heapq.nlargest(self.probes, best)).T
        return nodes[
            _distance_ratios(-neg_distances, -neg_distances[0]) <= self.ratio
        ].astype(np.int32)

    def _needed(
        self, sample: np.ndarray, start: int, n_queries: int, k: int, recall: float
    ) -> tuple[int, float]:
        """Estimate the probe count and distance ratio that each miss at most ``(1 - recall) / 2`` of the neighbours."""
        ranks = []
        ratios = []
        squared_norms = np.einsum("ij,ij->i", sample, sample)
        for query in sample[start : start + n_queries]:
            neighbours = np.argsort(squared_norms - 2 * (sample @ query))[1 : k + 1]
            distances = np.linalg.norm(self.points - query, axis=1)
            list_ids = self.lists_to_store(sample[neighbours])
            min_list_distances = np.where(
                list_ids >= 0, distances[list_ids], np.inf
            ).min(axis=1)
            ranks.extend(
                np.searchsorted(np.sort(distances), min_list_distances, side="right")
            )
            ratios.extend(_distance_ratios(min_list_distances, distances.min()))
        return tuple(
            np.quantile(values, (1 + recall) / 2, method="higher")
            for values in (ranks, ratios)
        )


def _distance_ratios(distances: np.ndarray, min_distance: float) -> np.ndarray:
    return (distances + 1e-30) / (min_distance + 1e-30)


def _find_nearest(
    vectors: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each vector's ``k`` nearest points, nearest first."""
    distances = squared_distances(vectors, points)
    k = min(k, len(points))
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    nearest = np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
    )
    return nearest, np.take_along_axis(distances, nearest, 1)


def _fit_balanced_centroids(
    vectors: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit about ``lists`` centroids by hierarchical k-means with a penalty on oversized clusters."""
    n_clusters = min(_BRANCHING_FACTOR, lists, len(vectors))
    if n_clusters < 2:
        return vectors.mean(axis=0, keepdims=True)
    centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    penalties = np.zeros(n_clusters)
    for _ in range(12):
        costs = squared_distances(vectors, centroids) + penalties
        labels = costs.argmin(axis=1)
        membership = labels == np.arange(n_clusters)[:, None]
        sizes = membership.sum(axis=1)
        centroids = np.where(
            sizes[:, None] > 0,
            membership @ vectors / np.maximum(sizes, 1)[:, None],
            centroids,
        )
        margin = np.median(np.diff(np.partition(costs, 1, axis=1)[:, :2]))
        penalties += margin * np.clip(sizes / sizes.mean() - 1, -1, 1) / 2
    lists_per_cluster = np.clip(
        np.round(lists * sizes / len(vectors)), 1, lists - 1
    ).astype(int)
    return np.concatenate(
        [
            _fit_balanced_centroids(vectors[mask], n, rng)
            for mask, n in zip(membership, lists_per_cluster)
            if mask.any()
        ]
    )


def _build_neighbourhood_graph(
    points: np.ndarray, degree: int = 16
) -> tuple[np.ndarray, ...]:
    """Build an undirected graph linking each centroid to its nearest neighbours, overall and among earlier insertions.

    Edges to earlier insertions keep the graph connected and give the first few centroids long-range links.
    """
    order = np.random.default_rng(0).permutation(len(points))
    adjacency = [set() for _ in points]
    for start in range(0, len(points), _BLOCK_ROWS):
        distances = squared_distances(
            points[order[start : start + _BLOCK_ROWS]], points[order]
        )
        for position, by_distance in enumerate(distances.argsort(axis=1), start):
            for neighbour in order[
                [
                    *by_distance[: degree + 1],
                    *by_distance[by_distance < position][: degree // 2],
                ]
            ]:
                adjacency[order[position]].add(neighbour)
                adjacency[neighbour].add(order[position])
    return tuple(np.array(sorted(neighbours), np.int32) for neighbours in adjacency)

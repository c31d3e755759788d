"""A hierarchical k-means tree over unit vectors with best-bin-first search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
The tree stores only centroids; the vectors assigned to its leaves remain in a Spark table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 20


class KMeansTree:
    """A k-means tree built by recursively clustering a ``sample`` of unit vectors.

    Splitting stops when a node has at most ``leaf_rows`` vectors or contains only duplicates.

    For internal node n, ``centroids[n]`` holds the centroids of ``children[n]``. Each child is
    either an internal node index or a leaf id encoded as ``~leaf_id``. Leaf ids are assigned in
    depth-first order, so nearby leaves have nearby ids.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> None:
        self.centroids: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(
            sample, branching, leaf_rows, np.random.default_rng(seed)
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                assignments = (vectors[indices] @ self.centroids[node].T).argmax(axis=1)
                for cluster_id, child in enumerate(self.children[node]):
                    stack.append((child, indices[assignments == cluster_id]))
        return leaf_ids

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent adds unvisited branches to a priority queue; the next resumes at the nearest.
        """
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = (self.centroids[node] @ -vector).tolist()
                (_, node), *siblings = sorted(zip(distances, self.children[node]))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield ~node

    def _grow(
        self,
        vectors: np.ndarray,
        branching: int,
        leaf_rows: int,
        rng: np.random.Generator,
    ) -> int:
        k = min(branching, math.ceil(len(vectors) / leaf_rows))
        centroids = _spherical_kmeans(vectors, k, rng) if k > 1 else ()
        if len(centroids) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        assignments = (vectors @ centroids.T).argmax(axis=1)
        clusters = (
            vectors[assignments == cluster_id] for cluster_id in range(len(centroids))
        )
        children = [
            self._grow(cluster, branching, leaf_rows, rng) for cluster in clusters
        ]
        self.centroids.append(centroids)
        self.children.append(children)
        return len(self.children) - 1


def _spherical_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means and return up to ``k`` unit centroids, dropping empty clusters."""
    centroids = np.unique(vectors[rng.choice(len(vectors), k, replace=False)], axis=0)
    for _ in range(_LLOYD_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = membership @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids[np.unique((vectors @ centroids.T).argmax(axis=1))]

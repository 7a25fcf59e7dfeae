"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """The centroid and child index range of each node, in breadth-first order. Node 0 is the root."""

    centroids: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample by spherical k-means until no leaf holds more than `leaf_size` distinct vectors."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([np.unique(sample, axis=0)])
        while queue:
            vectors, first_child = queue.popleft(), len(centroids)
            if len(vectors) > leaf_size:
                centres, labels = _kmeans(
                    vectors,
                    min(branching, math.ceil(2 * len(vectors) / leaf_size)),
                    rng,
                )
                if len(non_empty := np.unique(labels)) > 1:
                    centroids.extend(centres[non_empty])
                    queue.extend(vectors[labels == cluster] for cluster in non_empty)
            children.append(range(first_child, len(centroids)))
        return cls(np.array(centroids), children)

    @property
    def leaf_count(self) -> int:
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centroids[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend, queue unexplored siblings, and resume at the nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = 1 - self.centroids[child_ids.start : child_ids.stop] @ query
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length; zero rows stay zero."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    centres = vectors[
        rng.choice(len(vectors), min(num_clusters, len(vectors)), replace=False)
    ]
    for _ in range(_ITERATIONS):
        membership = (vectors @ centres.T).argmax(axis=1) == np.arange(len(centres))[
            :, None
        ]
        centres = l2_normalise(membership @ vectors)
    return centres, (vectors @ centres.T).argmax(axis=1)

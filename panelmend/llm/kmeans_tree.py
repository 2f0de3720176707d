"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal."""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log

import numpy as np

from panelmend.llm.arrays import run_offsets

_ITERATIONS = 12


class KMeansTree:
    """A spherical k-means tree fitted to a sample, with about `n_leaves` leaves and up to `branching` children per node.

    Nodes are numbered breadth-first, so the children of node i are `range(first_child[i], first_child[i + 1])`.
    """

    def __init__(self, sample: np.ndarray, n_leaves: int, branching: int, seed: int):
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        first_child = []
        nodes = [(np.arange(len(sample)), n_leaves)]
        for members, target_leaves in nodes:
            first_child.append(len(nodes))
            if target_leaves < 2 or len(members) < 2:
                continue
            n_children = round(
                target_leaves ** (1 / ceil(log(target_leaves, branching)))
            )
            child_centroids, labels = _fit_kmeans(
                sample[members], min(n_children, len(members)), rng
            )
            for child in children if len(children := np.unique(labels)) > 1 else ():
                centroids.append(child_centroids[child])
                nodes.append(
                    (members[labels == child], target_leaves * np.mean(labels == child))
                )
        self.centres = np.array(centroids, np.float64)
        self.first_child = [*first_child, len(nodes)]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int64)
        is_internal = np.diff(self.first_child) > 0
        while len(active_rows := np.flatnonzero(is_internal[nodes])):
            active_rows = active_rows[np.argsort(nodes[active_rows], kind="stable")]
            for start, end in pairwise(run_offsets(nodes[active_rows]).tolist()):
                rows = active_rows[start:end]
                children = self._children(nodes[rows[0]])
                nodes[rows] = children.start + (
                    vectors[rows] @ self.centres[children].T
                ).argmax(axis=1)
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf in best-bin-first order for `query`.

        Each descent follows the nearest child down to a leaf and pushes the siblings onto a priority queue. The next
        descent starts from the nearest branch in that queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while (children := self._children(node)).start < children.stop:
                distances = (-(self.centres[children] @ query)).tolist()
                (_, node), *siblings = sorted(
                    zip(distances, range(children.start, children.stop))
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def _children(self, node: int) -> slice:
        return slice(self.first_child[node], self.first_child[node + 1])


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(k)[:, None]).astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids, (points @ centroids.T).argmax(axis=1)

"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np

from outreach.llm.vectors import (
    kmeans,
    find_nearest_centroid,
    squared_norms,
    pad_or_truncate,
)

_MAX_DEPTH = 32


@dataclass(frozen=True)
class _InternalNode:
    """An internal tree node. Each child is either another internal node or a leaf id."""

    centres: np.ndarray
    children: list


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree. Leaf ids are assigned depth first, so nearby ids are close in vector space."""

    root: _InternalNode | int
    leaves: int
    width: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: float, seed: int
    ) -> KMeansTree:
        """Recursively split the sample until each leaf holds at most `leaf_points` points."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(points: np.ndarray, depth: int) -> _InternalNode | int:
            n_clusters = min(branching, ceil(len(points) / leaf_points))
            centroids = (
                kmeans(points, n_clusters, rng)
                if n_clusters > 1 and depth < _MAX_DEPTH
                else []
            )
            if len(centroids) < 2:
                return next(leaf_ids)
            nearest = find_nearest_centroid(points, centroids)
            clusters = (points[nearest == child] for child in range(len(centroids)))
            return _InternalNode(
                centroids, [build_subtree(cluster, depth + 1) for cluster in clusters]
            )

        return cls(
            build_subtree(np.unique(sample, axis=0), 0), next(leaf_ids), sample.shape[1]
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by greedily descending to the nearest child."""
        points = pad_or_truncate(points, self.width)
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                nearest = find_nearest_centroid(points[rows], node.centres)
                stack += [
                    (child, rows[nearest == k]) for k, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the nearest branch in the queue.
        """
        query = pad_or_truncate(query[None], self.width)
        queue = [(0.0, 0, self.root)]
        tiebreaker = count(1)
        while queue:
            node = heapq.heappop(queue)[-1]
            while not isinstance(node, int):
                distances = squared_norms(node.centres - query).tolist()
                nearest, *siblings = sorted(zip(distances, tiebreaker, node.children))
                for entry in siblings:
                    heapq.heappush(queue, entry)
                node = nearest[-1]
            yield node

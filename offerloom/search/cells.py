"""K-d tree partitioning of profile vectors into cells of similar size."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

# Avoid splitting points that differ only by floating-point noise.
MIN_SPREAD = 1e-18


class SimilarityMetric(Protocol):
    """A similarity metric that decreases as the sum of per-dimension costs increases."""

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to points in the space that the tree partitions."""

    def costs(self, deltas: np.ndarray) -> np.ndarray:
        """Return the cost of each absolute coordinate difference between points."""

    def similarity_at(self, cost: np.ndarray) -> np.ndarray:
        """Return the maximum similarity of two points whose costs sum to ``cost``."""

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise similarity matrix between the left and right points."""


@dataclass(frozen=True)
class CosineSimilarity:
    """Cosine similarity; 0 if either vector is all zero."""

    def points(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1.0)

    def costs(self, deltas: np.ndarray) -> np.ndarray:
        return deltas**2

    def similarity_at(self, cost: np.ndarray) -> np.ndarray:
        return 1 - cost / 2

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left @ right.T


@dataclass(frozen=True)
class WeightedDistance:
    """1 / (1 + weighted Euclidean distance), where a categorical dimension differs by 0 or 1."""

    weights: tuple[float, ...]
    categorical: tuple[bool, ...]

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return vectors

    def costs(self, deltas: np.ndarray) -> np.ndarray:
        return np.where(self.categorical, deltas > 0, deltas**2) * self.weights

    def similarity_at(self, cost: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.sqrt(cost))

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cost = np.zeros((len(left), len(right)))
        for a, b, weight, is_categorical in zip(
            left.T, right.T, self.weights, self.categorical
        ):
            cost += weight * (
                a[:, None] != b if is_categorical else (a[:, None] - b) ** 2
            )
        return self.similarity_at(cost)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree of bounding boxes ``low..high``. Node 0 is the root and leaves are the cells.

    An internal node routes points at or below ``threshold`` in its ``dimension`` to
    ``first_child`` and the rest to ``first_child + 1``. A leaf's ``first_child`` is 0.
    """

    metric: SimilarityMetric
    low: np.ndarray
    high: np.ndarray
    dimension: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, metric: SimilarityMetric, points_per_cell: int
    ) -> "CellTree":
        """Build the tree by splitting nodes at the mean of their highest-spread dimension.

        A node is a leaf if it has at most ``points_per_cell`` sample points or no usable split.
        """
        unbounded = np.full(sample.shape[1], np.inf)
        nodes = [(-unbounded, unbounded, sample)]
        splits = []
        # Children are appended during iteration, which numbers the nodes in breadth-first order.
        for low, high, points in nodes:
            split = (
                _find_best_split(points, metric)
                if len(points) > points_per_cell
                else None
            )
            if split is None:
                splits.append((0, 0.0, 0))
                continue
            dimension, threshold = split
            splits.append((dimension, threshold, len(nodes)))
            is_split_dim = np.arange(len(low)) == dimension
            is_left = points[:, dimension] <= threshold
            nodes.append(
                (low, np.where(is_split_dim, threshold, high), points[is_left])
            )
            nodes.append(
                (np.where(is_split_dim, threshold, low), high, points[~is_left])
            )
        lows, highs, _ = zip(*nodes)
        return cls(
            metric, np.array(lows), np.array(highs), *map(np.array, zip(*splits))
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.zeros(len(points), np.int64)
        while (rows := np.flatnonzero(self.first_child[nodes])).size:
            parents = nodes[rows]
            is_right = points[rows, self.dimension[parents]] > self.threshold[parents]
            nodes[rows] = self.first_child[parents] + is_right
        return nodes

    def cells_within(
        self, points: np.ndarray, lower_bounds: np.ndarray, radius_share: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells that could contain a match meeting each point's similarity lower bound.

        Returns row indices and cell ids, sorted by row. A ``radius_share`` below 1 shrinks the
        search radius, skipping cells that overlap only the edge of the search region.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        leaf_hits = []
        while rows.size:
            deltas = np.abs(
                points[rows] - np.clip(points[rows], self.low[nodes], self.high[nodes])
            )
            cost = self.metric.costs(deltas).sum(axis=1) / radius_share**2
            in_range = self.metric.similarity_at(cost) >= lower_bounds[rows]
            children = self.first_child[nodes]
            is_leaf = in_range & (children == 0)
            is_internal = in_range & (children > 0)
            leaf_hits.append((rows[is_leaf], nodes[is_leaf]))
            rows = np.repeat(rows[is_internal], 2)
            nodes = (children[is_internal, None] + [0, 1]).ravel()
        rows, cells = map(np.concatenate, zip(*leaf_hits))
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def _find_best_split(
    points: np.ndarray, metric: SimilarityMetric
) -> tuple[int, float] | None:
    centroid = points.mean(axis=0)
    is_splittable = (points.min(axis=0) <= centroid) & (centroid < points.max(axis=0))
    spread = np.where(
        is_splittable, metric.costs(np.abs(points - centroid)).mean(axis=0), 0.0
    )
    dimension = int(spread.argmax())
    return (
        (dimension, float(centroid[dimension]))
        if spread[dimension] > MIN_SPREAD
        else None
    )

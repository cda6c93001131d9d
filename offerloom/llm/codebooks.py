"""The two quantisers of an inverted multi-index, and the cell traversal order for a query."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. A cell is a centroid pair, numbered row-major."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means on each half of the vectors in ``sample``, which must be shuffled."""
        return cls(*[_fit_kmeans(half, n_centroids) for half in _halves(sample)])

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector, given by the nearest centroid for each half."""
        first, second = _halves(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each centroid's distance (negated inner product) to its half of ``query``."""
        first, second = _halves(query)
        return -(self.first @ first), -(self.second @ second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance, using the multi-sequence algorithm.

        With both halves' centroids sorted, a pair becomes a candidate only after its predecessor in
        the same row has been yielded, so the heap never holds more than one pair per row.
        """
        row_dists, column_dists = self.distances(query)
        rows = np.argsort(row_dists, kind="stable")
        columns = np.argsort(column_dists, kind="stable")
        row_dists = row_dists[rows].tolist()
        column_dists = column_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def depths(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the worst-case number of cells ``traverse`` yields to reach each of ``cells``."""
        cell_dists = np.add.outer(*self.distances(query)).ravel()
        return np.searchsorted(np.sort(cell_dists), cell_dists[cells], side="right")


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    _, unique_indices = np.unique(points.sum(axis=1), return_index=True)
    centroids = points[np.sort(unique_indices)[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids

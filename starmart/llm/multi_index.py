"""NumPy routines for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a unit vector is quantised with its own codebook, and each pair of centroids defines a cell. A
query's squared distance to a cell is the sum of its halves' squared distances to the two centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Quantiser:
    """Two codebooks of equal size. Cell `i * size + j` pairs centroid `i` of the first with `j` of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, num_centroids: int) -> "Quantiser":
        """Run k-means on each half of the vectors. Requires at least `num_centroids` unit vectors in random order."""
        return cls(
            *(_k_means(half, num_centroids) for half in np.hsplit(unit_vectors, 2))
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def half_distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.hsplit(unit_vectors, 2)
        return _squared_distances(left, self.first), _squared_distances(
            right, self.second
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        left_dists, right_dists = self.half_distances(unit_vectors)
        return left_dists.argmin(axis=1) * self.size + right_dists.argmin(axis=1)


def cells_by_distance(left_dists: np.ndarray, right_dists: np.ndarray) -> Iterator[int]:
    """Yield all cells, nearest first, given a query's distances to each codebook. The heap holds only the frontier."""
    rows = np.argsort(left_dists, kind="stable").tolist()
    columns = np.argsort(right_dists, kind="stable").tolist()
    row_dists = left_dists[rows].tolist()
    column_dists = right_dists[columns].tolist()
    size = len(rows)
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * size + columns[column]
        if column + 1 < size:
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < size:
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors by a power of two so that squaring cannot overflow. Cosine similarity is unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / l2_norms(vectors)[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=num_centroids)
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids

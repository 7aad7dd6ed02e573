"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The inverted multi-index", 2012).

Vectors are split into two subvectors, each with its own codebook. A pair of codewords defines a cell, so two
codebooks of K codewords give a grid of K * K cells. The distance to a cell is the sum over both subvectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

KMEANS_STEPS = 10
ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> Self:
        """Train both codebooks with k-means. ``sample`` must be shuffled and have at least ``n_codewords`` rows."""
        return cls(
            tuple(
                _kmeans(subvectors, n_codewords)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest cells, closest first, using multi-sequence traversal.

        With both codebooks sorted by distance, distance increases along every grid row. The next cell is
        therefore the nearest of each row's first unvisited cell, so the grid is never materialized.
        """
        subspaces = zip(np.array_split(vectors, 2, axis=1), self.codebooks)
        distances = [
            _distances(subvectors, codebook) for subvectors, codebook in subspaces
        ]
        rows, columns = (
            np.argsort(distance, kind="stable")[:, :count] for distance in distances
        )
        row_dists, column_dists = map(
            np.take_along_axis, distances, (rows, columns), (1, 1)
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        visited = np.zeros(rows.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        cells = np.empty((len(vectors), count), np.int64)
        for step in range(count):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                rows[vec_idx, row] * len(self.codebooks[1])
                + columns[vec_idx, visited[vec_idx, row]]
            )
            visited[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, visited[vec_idx, row]]
            )
        return cells

    def depth_for(
        self, sample: np.ndarray, min_cosine: float, target_recall: float
    ) -> int:
        """Estimate how many cells to probe to reach ``target_recall`` for neighbours at ``min_cosine``.

        These worst-case neighbours, exactly at the threshold, are generated by randomly rotating the sample.
        """
        if sample.shape[1] == 1:
            return 1
        orthogonal = np.random.default_rng(0).normal(size=sample.shape)
        orthogonal = l2_normalize(
            orthogonal - sample * np.sum(orthogonal * sample, axis=1, keepdims=True)
        )
        neighbour_cells = self.nearest_cells(
            min_cosine * sample + np.sqrt(1 - min_cosine**2) * orthogonal, 1
        )
        depth = 1
        while True:
            depth = min(4 * depth, self.cell_count)
            recalls = np.cumsum(
                (self.nearest_cells(sample, depth) == neighbour_cells).sum(axis=0)
            ) / len(sample)
            if recalls[-1] >= target_recall:
                return int(np.searchsorted(recalls, target_recall)) + 1


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow for extreme values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm because it does not affect the ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[:count].copy()
    chunks = np.array_split(points, len(points) // ROWS_PER_CHUNK + 1)
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=count)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids

"""Inverted multi-index that partitions vectors into many similarly sized cells using two small codebooks.

Each half of a vector is assigned to its nearest centroid, and the pair of centroids identifies the cell (Babenko and
Lempitsky, 2012). With k centroids per half there are k * k cells, and finding a vector's nearest cells takes 2 * k
distance computations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_DISTANCES_PER_CHUNK = 1 << 20
_KMEANS_ITERATIONS = 6
_ROWS_PER_CENTROID = 32
_LEAST_ROWS_PER_CENTROID = 8
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Grid:
    """An inverted multi-index, holding one codebook of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_probes: int, max_scan_fraction: float) -> Grid:
        """Fit the coarsest grid where probing ``num_probes`` cells scans at most ``max_scan_fraction`` of other rows.

        Centroids adapt to the data, so dense clusters are partitioned finely and empty regions not at all. ``sample``
        must be in random order, because coarse grids are fitted on a prefix of it.
        """
        num_centroids = 1
        while True:
            training_rows = sample[: _ROWS_PER_CENTROID * (num_centroids + 64)]
            grid = cls(
                *(
                    _fit_centroids(half, num_centroids)
                    for half in np.array_split(training_rows, 2, axis=1)
                )
            )
            probes = grid.nearest_cells(training_rows, num_probes)
            row_cells = np.sort(probes[:, 0])
            pair_cnt = np.sum(
                row_cells.searchsorted(probes, "right") - row_cells.searchsorted(probes)
            ) - len(training_rows)
            num_centroids = math.ceil(1.15 * num_centroids)
            if pair_cnt <= max_scan_fraction * len(
                training_rows
            ) ** 2 or num_centroids * _LEAST_ROWS_PER_CENTROID > len(sample):
                return grid

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each vector's ``num_probes`` nearest cells, starting with the cell it is assigned to."""
        num_centroids = len(self.first)
        ranks = np.arange(1, min(num_probes, num_centroids) + 1)
        # Prune candidates: at least i * j - 1 cells are closer than the one formed by the i-th and j-th nearest centroids.
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= num_probes)
        cell_ids = []
        chunk_size = max(
            1, _MAX_DISTANCES_PER_CHUNK // max(num_centroids, len(rank_pairs[0]))
        )
        for start in range(0, len(vectors), chunk_size):
            distances = self._distances(vectors[start : start + chunk_size])
            first, second = (
                np.argsort(half)[:, rank]
                for half, rank in zip(distances, rank_pairs, strict=True)
            )
            cell_distances = np.take_along_axis(
                distances[0], first, 1
            ) + np.take_along_axis(distances[1], second, 1)
            cell_ids.append(
                np.take_along_axis(
                    first * num_centroids + second,
                    np.argsort(cell_distances, kind="stable")[:, :num_probes],
                    1,
                )
            )
        return np.concatenate(cell_ids)

    def cells_to_reach(self, vectors: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of cells that each vector must probe to find its target."""
        target_cells = zip(
            *np.divmod(self.nearest_cells(targets, 1)[:, 0], len(self.first)),
            strict=True,
        )
        return [
            int(
                np.searchsorted(
                    np.sort(second), first[row] + second[column] - first + _TOLERANCE
                ).sum()
            )
            for first, second, (row, column) in zip(
                *self._distances(vectors), target_cells, strict=True
            )
        ]

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _distances,
                np.array_split(vectors, 2, axis=1),
                (self.first, self.second),
            )
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run a few k-means iterations, initialized from a uniform sample of the points."""
    centroids = points[
        np.random.default_rng(0).choice(len(points), num_centroids, replace=False)
    ]
    chunks = np.array_split(
        points, 1 + len(points) * num_centroids // _MAX_DISTANCES_PER_CHUNK
    )
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        # Include each centroid in its own mean, so that the centroid of an empty cluster stays unchanged.
        np.add.at(centroids, labels, points)
        centroids /= np.bincount(labels, minlength=num_centroids)[:, None] + 1
    return centroids

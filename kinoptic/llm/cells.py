"""Partition the unit sphere into Voronoi cells around centroids fitted to a sample with spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10
_MAX_PRODUCTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Centroids:
    """Cell ids in ascending order (``numbers``) and their centroids (``centres``), one row per cell."""

    numbers: np.ndarray
    centres: np.ndarray

    @classmethod
    def whole(cls, dimension: int) -> Centroids:
        """Return a single cell covering the whole space."""
        return cls(np.zeros(1, np.int32), np.zeros((1, dimension)))

    @classmethod
    def fit(cls, points: np.ndarray, n_cells: int, seed: int) -> Centroids:
        """Fit up to ``n_cells`` centroids to unit vectors. Initializing at random points gives dense regions more cells."""
        initial_centroids = np.unique(
            np.random.default_rng(seed).permutation(points)[:n_cells], axis=0
        )
        centroids = cls(
            np.arange(len(initial_centroids), dtype=np.int32), initial_centroids
        )
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(initial_centroids)
            np.add.at(sums, centroids.nearest(points, 1)[:, 0], points)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = cls(
                centroids.numbers,
                np.divide(sums, norms, out=centroids.centres.copy(), where=norms > 0),
            )
        return centroids

    def nearest(self, points: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ids of up to ``n_cells`` nearest cells for each point, nearest first."""

        def top_k(similarities: np.ndarray) -> np.ndarray:
            if n_cells == 1:
                return self.numbers[similarities.argmax(axis=1, keepdims=True)]
            return self.numbers[
                np.argsort(-similarities, axis=1, kind="stable")[:, :n_cells]
            ]

        return np.vstack(
            [top_k(similarities) for similarities in self._products(points)]
        )

    def ranks(self, point: np.ndarray, cell_ids: Sequence[int]) -> np.ndarray:
        """Return the 1-based rank of each of ``cell_ids`` among all cells, ordered by distance to ``point``."""
        order = self.nearest(point[None], len(self.numbers))[0]
        return np.argsort(order)[np.searchsorted(self.numbers, cell_ids)] + 1

    def _products(self, points: np.ndarray) -> Iterator[np.ndarray]:
        n_batches = len(points) * len(self.centres) // _MAX_PRODUCTS_PER_BATCH + 1
        return (batch @ self.centres.T for batch in np.array_split(points, n_batches))

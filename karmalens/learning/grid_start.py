"""Centroid initialisation for Euclidean k-means, using a coarse grid over the scaled features.

Spark counts the users in each cell of a fixed grid. Running many restarts on these weighted cells
is cheap, and only a few passes over the full data are needed afterwards. Unlike initialisation
from sampled rows, the result does not depend on how the data is partitioned.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from karmalens.learning.scaling import SCALED_COLUMNS

# Cells are half a standard deviation wide and the outermost ones are unbounded, so there are
# at most 17^4 of them.
_CELLS_PER_STDDEV = 2
_MAX_CELL_INDEX = 8
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class GridHistogram:
    """The mean vector and user count of each non-empty grid cell."""

    means: np.ndarray
    counts: np.ndarray

    def starting_centres(self, k: int) -> np.ndarray:
        """Return the lowest-cost centroids from several weighted k-means++ runs on the cells."""
        rng = np.random.default_rng(k)
        candidates = [self._settle(self._spread(k, rng)) for _ in range(_NUM_RESTARTS)]
        return min(
            candidates,
            key=lambda centroids: self.counts @ self._distances(centroids).min(axis=1),
        )

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        indices, weights = [], self.counts
        for _ in range(k):
            weights = weights if weights.any() else self.counts
            indices.append(rng.choice(len(weights), p=weights / weights.sum()))
            weights = self.counts * self._distances(self.means[indices]).min(axis=1)
        return self.means[indices]

    def _settle(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                np.eye(len(centroids))[self._distances(centroids).argmin(axis=1)].T
                * self.counts
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centroids = np.where(
                sizes > 0, member_weights @ self.means / np.maximum(sizes, 1), centroids
            )
            if np.allclose(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        offsets = self.means[:, None] - centroids
        return np.einsum("ijk,ijk->ij", offsets, offsets)


def build_grid_histogram(scaled_df: DataFrame) -> GridHistogram:
    """Aggregate users into grid cells in a single pass."""
    cell_indices = (
        expr(
            f"least(greatest(floor({column} * {_CELLS_PER_STDDEV}), -{_MAX_CELL_INDEX}), "
            f"{_MAX_CELL_INDEX})"
        )
        for column in SCALED_COLUMNS
    )
    rows = (
        scaled_df.groupBy(*cell_indices)
        .agg(*map(avg, SCALED_COLUMNS), count("*"))
        .collect()
    )
    cell_stats = np.array(sorted(map(tuple, rows)), dtype=float).reshape(
        -1, 2 * len(SCALED_COLUMNS) + 1
    )
    return GridHistogram(
        cell_stats[:, len(SCALED_COLUMNS) : -1].round(6), cell_stats[:, -1]
    )

"""Voronoi partitioning of feature space around k-means centres, used to select which cells a search probes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from wardrisk.estimators import Saved
from wardrisk.models.base import TrainingSet
from wardrisk.models.numerics import row_slices, squared_distances
from wardrisk.operators.blocks import Summary
from wardrisk.operators.parcels import hash_keys

KMEANS_PASSES = 4


@dataclass(frozen=True)
class VoronoiCells(Saved):
    """Assigns each row to the cell of its nearest centre. ``sizes`` holds the row count per cell."""

    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, data: TrainingSet, n_cells: int, seed: int) -> VoronoiCells:
        """Run a few Lloyd iterations from rows sampled by key. Unlike MLlib, the result is independent of partitioning."""

        def aggregate_cells(centres: np.ndarray) -> Summary:
            return data.blocks.total(lambda block: _cell_sums(block["x"], centres))

        return cls._refine(data.draw(n_cells, seed), aggregate_cells)

    @classmethod
    def of(cls, x: np.ndarray, keys: np.ndarray, n_cells: int) -> VoronoiCells:
        """Fit the cells locally on the in-memory rows of a single task."""
        return cls._refine(
            x[np.argsort(hash_keys(keys))[:n_cells]], partial(_cell_sums, x)
        )

    def homes(self, x: np.ndarray) -> np.ndarray:
        return _nearest_centre(x, self.centres)

    def ranks(self, x: np.ndarray) -> np.ndarray:
        """Return each cell's zero-based distance rank for each row, shaped (rows, cells)."""
        return self._nearest_first(x).argsort(axis=1)

    def nearest(self, x: np.ndarray, n_cells: int, min_members: int) -> np.ndarray:
        """Return a (rows, cells) mask of each row's ``n_cells`` nearest cells, extended to cover ``min_members`` rows."""
        order = self._nearest_first(x)
        preceding_rows = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            mask,
            order,
            (np.arange(order.shape[1]) < n_cells) | (preceding_rows < min_members),
            axis=1,
        )
        return mask & (self.sizes > 0)

    def _nearest_first(self, x: np.ndarray) -> np.ndarray:
        return np.argsort(squared_distances(x, self.centres), axis=1, kind="stable")

    @classmethod
    def _refine(
        cls, initial_centres: np.ndarray, cell_sums: Callable[[np.ndarray], Summary]
    ) -> VoronoiCells:
        centres = np.unique(initial_centres, axis=0)
        for _ in range(KMEANS_PASSES if len(centres) > 1 else 0):
            sizes, sums = cell_sums(centres).values()
            centres = sums[sizes > 0] / sizes[sizes > 0, None]
        return cls(centres, cell_sums(centres)["sizes"])


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    slices = row_slices(len(x), len(centres))
    return np.concatenate(
        [squared_distances(x[rows], centres).argmin(axis=1) for rows in slices]
    )


def _cell_sums(x: np.ndarray, centres: np.ndarray) -> Summary:
    cell_ids = _nearest_centre(x, centres)
    sums = np.column_stack(
        [np.bincount(cell_ids, values, len(centres)) for values in x.T]
    )
    return {"sizes": np.bincount(cell_ids, minlength=len(centres)), "sums": sums}

"""Shared components of the tree models: feature binning and decision trees over binned features."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from wardrisk.estimators import Saved
from wardrisk.models.base import NO_FOLD, RiskModel
from wardrisk.models.numerics import row_slices
from wardrisk.operators.block_quantiles import column_quantiles
from wardrisk.operators.blocks import Blocks

MAX_BINS = 255

# Batch size for row-wise operations, which keeps temporary arrays small however many rows a task holds.
SLICE_ROWS = 16_384

_NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("threshold", "u1"), ("left", "<i4"), ("value", "<f8")]
)


@dataclass(frozen=True)
class Binning(Saved):
    """Ascending bin edges for each feature. A value's bin is the number of edges below it, and fits in one byte."""

    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, blocks: Blocks, max_bins: int, held_out: int = NO_FOLD) -> Binning:
        """Place bin edges at evenly spaced quantiles, starting at the minimum so that rare flags can be split on.

        The quantiles are exact over all rows outside the ``held_out`` fold, regardless of how rows are partitioned.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie from 2 to {MAX_BINS}")
        edges = column_quantiles(
            blocks, lambda block: block["x"][block["fold"] != held_out], max_bins - 1
        )
        return cls([np.unique(column) for column in edges])

    def apply(self, x: np.ndarray) -> np.ndarray:
        bins = np.empty(x.shape, np.uint8)
        for feature, edges in enumerate(self.cuts):
            bins[:, feature] = np.searchsorted(edges, x[:, feature])
        return bins


@dataclass
class Tree(Saved):
    """A decision tree stored as parallel node arrays, with the root at index 0.

    Rows whose bin for ``feature`` exceeds ``threshold`` go to node ``left + 1``, and the rest go to ``left``. A leaf
    is its own left child and has a threshold that no bin exceeds, so rows that reach it stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, value: float = 0.0) -> Tree:
        return cls(
            np.zeros(1, np.intp),
            np.full(1, MAX_BINS, np.uint8),
            np.zeros(1, np.intp),
            np.full(1, value),
        )

    def __len__(self) -> int:
        return len(self.left)

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Split the given leaves in place and return the new node indices as (left, right) pairs."""
        children = np.arange(len(self), len(self) + 2 * len(nodes))
        self.feature = np.concatenate([self.feature, np.zeros_like(children)])
        self.threshold = np.concatenate(
            [self.threshold, np.full(len(children), MAX_BINS, np.uint8)]
        )
        self.left = np.concatenate([self.left, children])
        self.value = np.concatenate([self.value, np.zeros(len(children))])
        self.feature[nodes], self.threshold[nodes], self.left[nodes] = (
            features,
            thresholds,
            children[::2],
        )
        return children.reshape(-1, 2)

    def descend(self, bins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the node each row reaches one level below its current node."""
        flat_indices = np.arange(0, bins.size, bins.shape[1]) + self.feature.take(nodes)
        return self.left.take(nodes) + (
            bins.take(flat_indices) > self.threshold.take(nodes)
        )

    def locate(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = np.zeros(len(bins), np.intp)
        is_internal = self.threshold != MAX_BINS
        for batch in row_slices(len(bins), 1, SLICE_ROWS):
            while is_internal.take(nodes[batch]).any():
                nodes[batch] = self.descend(bins[batch], nodes[batch])
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value.take(self.locate(bins))

    def places_among(self, selected_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each of ``nodes`` in ``selected_nodes``, or -1 if it is absent."""
        positions = np.full(len(self), -1)
        positions[selected_nodes] = np.arange(len(selected_nodes))
        return positions.take(nodes)

    def with_branches(self, subtrees: Mapping[int, Tree]) -> Tree:
        """Return a copy of this tree with the given leaves replaced by subtrees."""
        trees = [self, *subtrees.values()]
        offsets = np.cumsum([0, *map(len, trees)])
        shifted = (
            (tree.feature, tree.threshold, tree.left + offset, tree.value)
            for tree, offset in zip(trees, offsets)
        )
        columns = [np.concatenate(column) for column in zip(*shifted)]
        for column in columns:
            column[list(subtrees)] = column[offsets[1:-1]]
        return Tree(*columns)

    def to_bytes(self) -> bytes:
        return np.rec.fromarrays(
            [self.feature, self.threshold, self.left, self.value], _NODE_DTYPE
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        nodes = np.frombuffer(data, _NODE_DTYPE)
        feature = nodes["feature"].astype(np.intp)
        left = nodes["left"].astype(np.intp)
        return cls(feature, nodes["threshold"].copy(), left, nodes["value"].copy())


@dataclass(eq=False)
class TreeModel(RiskModel):
    """A fitted ensemble of trees."""

    binning: Binning

    @abstractmethod
    def _impurity_decrease(self) -> np.ndarray:
        """Return each feature's impurity decrease, summed over all splits and weighted by their row counts."""

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity decrease, or all zeros if no tree has a split."""
        decrease = self._impurity_decrease()
        return dict(zip(self.features, (decrease / (decrease.sum() or 1)).tolist()))

"""Histogram-based split finding for gradient-boosted trees, batched over the current tree of many fits.

Rows only contribute sums per node, feature and bin, so they can be partitioned arbitrarily. Gradients are first
quantized to a fixed-point precision at which every sum is exact. Histograms are therefore independent of partitioning,
and a node's histogram can be computed by subtracting its sibling's from its parent's.

The root of a tree is node 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from wardrisk.estimators import Saved
from wardrisk.models.numerics import expit, row_slices
from wardrisk.models.trees import MAX_BINS

# Indices of the histogram statistics. The hessian can be omitted if no constraint uses it.
ROWS, GRADIENT, HESSIAN = range(3)

# Histograms are built and searched in chunks of about this many cells, so that each chunk fits in the CPU cache.
CACHED_CELLS = 24_000

# Rows per chunk when large inputs are accumulated feature by feature.
TALLIED_ROWS = 16_384

# For this many top levels of a tree, evaluating every node for every row is faster than looking up each row's node.
COMPARED_LEVELS = 5

# A split, with the statistics of its left and right children. Omitted statistics are NaN.
SPLIT_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("node", "i4"),
        ("feature", "i4"),
        ("threshold", "u1"),
        ("gain", "f8"),
        ("sums", "f8", (2, 3)),
    ]
)


class TreeConstraints(NamedTuple):
    """Constraints for a batch of trees, with one array entry per tree. See ``BoostedTrees`` for descriptions."""

    depth: np.ndarray
    rate: np.ndarray
    min_leaf: np.ndarray
    second_order: np.ndarray
    l2: np.ndarray
    min_hessian: np.ndarray
    max_leaves: np.ndarray


class LevelNodes(NamedTuple):
    """A set of nodes on the same level, with their tree indices and row counts."""

    tree: np.ndarray
    node: np.ndarray
    n_rows: np.ndarray

    def take(self, indices: np.ndarray) -> LevelNodes:
        return LevelNodes(*(values[indices] for values in self))


@dataclass(frozen=True)
class FullTrees(Saved):
    """A batch of full binary trees of equal depth.

    ``feature`` and ``threshold`` are indexed by (tree, internal node), and ``value`` by (tree, leaf). Rows go right if
    their bin is above the threshold. A node that was not split sends all its rows left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def gather(cls, groups: Sequence[FullTrees], index: int) -> FullTrees:
        """Stack the tree at ``index`` from each group."""
        return cls(
            *map(
                np.array,
                zip(
                    *(
                        (
                            group.feature[index],
                            group.threshold[index],
                            group.value[index],
                        )
                        for group in groups
                    )
                ),
            )
        )

    @property
    def depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, trees: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child node that each of the given rows of ``bins`` reaches from its current tree and node."""
        flat_indices = trees * self.value.shape[1] + nodes
        return 2 * nodes + (
            bins.take(rows * bins.shape[1] + self.feature.take(flat_indices))
            > self.threshold.take(flat_indices)
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf value in each tree, with shape (trees, rows)."""
        n_trees, n_leaves = self.value.shape
        rows = np.arange(len(bins))
        values = np.empty((n_trees, len(bins)), self.value.dtype)
        top_nodes = slice(1 << COMPARED_LEVELS)
        used_features, feature_indices = np.unique(
            self.feature[:, top_nodes], return_inverse=True
        )
        bins_by_feature = np.ascontiguousarray(bins.T[used_features])
        for chunk in row_slices(n_trees, max(len(bins), 1), CACHED_CELLS):
            trees = np.arange(n_trees)[chunk, None]
            nodes = _traverse_trees(
                bins_by_feature.take(feature_indices[chunk], axis=0)
                > self.threshold[chunk, top_nodes, None]
            )
            for _ in range(COMPARED_LEVELS, self.depth):
                nodes = self.descend(bins, rows, trees, nodes)
            values[chunk] = self.value.take((trees - 1) * n_leaves + nodes)
        return values


def log_loss_derivatives(
    margins: np.ndarray, labels: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return per-row gradients and hessians, quantized so that a sum over all ``n_rows`` is exact in a double."""
    scale = 2.0 ** (51 - n_rows.bit_length())
    probability = expit(margins)
    return (
        np.rint(
            np.array([probability - labels, probability * (1 - probability)]) * scale
        )
        / scale
    )


@dataclass(frozen=True)
class SplitSearch:
    """Builds histograms and searches them for the best splits.

    Histograms have shape (statistics, nodes, cells). The cells are the concatenated bins of all features, with each
    feature starting at its entry in ``offsets``.
    """

    rules: TreeConstraints
    offsets: np.ndarray
    n_statistics: int = 3

    @property
    def n_features(self) -> int:
        return len(self.offsets) - 1

    @property
    def node_bytes(self) -> int:
        return int(8 * self.n_statistics * self.offsets[-1])

    def without_idle_hessians(self) -> SplitSearch:
        """Return an equivalent search that omits hessians from its histograms if only the leaves need them."""
        return (
            self
            if self.rules.second_order.any() or self.rules.min_hessian.any()
            else replace(self, n_statistics=2)
        )

    def empty_histograms(self, n_nodes: int) -> np.ndarray:
        return np.zeros((self.n_statistics, n_nodes, self.offsets[-1]))

    def count(
        self,
        histograms: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        derivatives: np.ndarray,
        node_indices: np.ndarray,
    ) -> None:
        """Accumulate the given rows of ``bins`` into the histograms of the nodes at ``node_indices``."""
        cell_offsets = (
            np.arange(histograms.shape[1])[:, None] * self.offsets[-1]
            + self.offsets[:-1]
        )
        for chunk in row_slices(len(rows), self.n_features, CACHED_CELLS):
            cells = cell_offsets.take(node_indices[chunk], axis=0)
            cells += bins.take(rows[chunk], axis=0)
            repeated = np.empty((self.n_statistics - 1, *cells.shape))
            repeated[:] = derivatives[: len(repeated), chunk, None]
            for sums, weights in zip(
                histograms, [1.0, *repeated.reshape(len(repeated), -1)]
            ):
                np.add.at(sums.ravel(), cells.ravel(), weights)

    def choose(
        self,
        histograms: np.ndarray,
        trees: np.ndarray,
        nodes: np.ndarray,
        parents: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best splits of the nodes with these ``histograms``, and of their siblings if given ``parents``.

        Also returns the cumulative histograms of the splits whose children may be split further, which are the next
        level's parents. Both ``histograms`` and ``parents`` are overwritten.
        """
        cum_histograms = self._cumulate(histograms)
        node_groups = [(nodes, cum_histograms)]
        if parents is not None:
            node_groups.append(
                (nodes ^ 1, np.subtract(parents, cum_histograms, out=parents))
            )
        splits, next_parents = [], []
        for group_nodes, sums in node_groups:
            split_indices, group_splits = self._best_splits(sums, trees, group_nodes)
            splits.append(group_splits)
            next_parents += [
                sums[:, i : i + 1]
                for i in split_indices[self.goes_on(group_splits)].tolist()
            ]
        return np.concatenate(splits), np.concatenate(
            [cum_histograms[:, :0], *next_parents], axis=1
        )

    def goes_on(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of the splits with at least one child that may be split further."""
        trees = splits["tree"]
        max_child_rows = splits["sums"][:, :, ROWS].max(axis=1)
        return (max_child_rows >= 2 * self.rules.min_leaf[trees]) & (
            2 * splits["node"] < 1 << self.rules.depth[trees]
        )

    def _cumulate(self, histograms: np.ndarray) -> np.ndarray:
        """Compute per-feature cumulative sums in place.

        Each feature's bins sum to the node total, so subtracting that total resets the sum at each feature boundary.
        """
        total = histograms[:, :, : self.offsets[1]].sum(axis=2, keepdims=True)
        histograms[:, :, self.offsets[1:-1]] -= total
        return np.cumsum(histograms, axis=2, out=histograms)

    def _best_splits(
        self, cum_histograms: np.ndarray, trees: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes that have a valid split with positive gain, and the best split of each."""
        cells = np.zeros(len(trees), np.intp)
        gains = np.zeros(len(trees))
        splittable = np.flatnonzero(
            cum_histograms[ROWS, :, -1] >= 2 * self.rules.min_leaf[trees]
        )
        for chunk in row_slices(len(splittable), cum_histograms.shape[2], CACHED_CELLS):
            indices = splittable[chunk]
            rules = TreeConstraints(
                *(setting[trees[indices], None] for setting in self.rules)
            )
            cells[indices], gains[indices] = _find_best_split_cells(
                cum_histograms.take(indices, axis=1), rules
            )
        split_indices = np.flatnonzero(gains)
        cells, left = (
            cells[split_indices],
            cum_histograms[:, split_indices, cells[split_indices]].T,
        )

        splits = np.zeros(len(split_indices), SPLIT_DTYPE)
        splits["tree"], splits["node"], splits["gain"] = (
            trees[split_indices],
            nodes[split_indices],
            gains[split_indices],
        )
        splits["feature"] = np.searchsorted(self.offsets, cells, side="right") - 1
        splits["threshold"] = cells - self.offsets[splits["feature"]]
        splits["sums"][:, :, HESSIAN] = np.nan
        splits["sums"][:, :, : len(cum_histograms)] = np.stack(
            [left, cum_histograms[:, split_indices, -1].T - left], axis=1
        )
        return split_indices, splits


class BundledHistograms:
    """Builds the same histograms as ``SplitSearch.count`` with fewer additions, which is faster for large nodes.

    Features with few bins are bundled and counted by their combined bin index. A row's count and gradient are
    accumulated in one operation, as the real and imaginary parts of a complex number.
    """

    def __init__(self, search: SplitSearch, n_nodes: int) -> None:
        self._search = search
        self._n_nodes = n_nodes
        self._n_bins = np.diff(search.offsets)
        self._bundles: list[list[int]] = [[]]
        for feature in np.argsort(self._n_bins, kind="stable").tolist():
            if self._n_bins[[*self._bundles[-1], feature]].prod() > MAX_BINS:
                self._bundles.append([])
            self._bundles[-1].append(feature)
        dtypes = [complex, float][: search.n_statistics - 1]
        self._sums = [
            [
                np.zeros((n_nodes, self._n_bins[bundle].prod()), dtype)
                for dtype in dtypes
            ]
            for bundle in self._bundles
        ]

    def add(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        derivatives: np.ndarray,
        node_indices: np.ndarray,
    ) -> None:
        """Accumulate the given rows of ``bins`` into the nodes at ``node_indices``."""
        for chunk in row_slices(len(rows), 1, TALLIED_ROWS):
            bins_by_feature = bins.take(rows[chunk], axis=0).T.copy()
            weights = [1 + 1j * derivatives[0, chunk], derivatives[1, chunk]]
            get_node_offsets = cache(
                partial(np.multiply, node_indices[chunk], dtype=np.intp)
            )
            for (first_feature, *other_features), sums in zip(
                self._bundles, self._sums
            ):
                combined_bins = bins_by_feature[first_feature]
                for feature in other_features:
                    combined_bins = (
                        combined_bins * np.uint8(self._n_bins[feature])
                        + bins_by_feature[feature]
                    )
                cells = get_node_offsets(sums[0].shape[1]) + combined_bins
                for accumulator, values in zip(sums, weights):
                    np.add.at(accumulator.ravel(), cells, values)

    def histograms(self) -> np.ndarray:
        """Return histograms with shape (statistics, nodes, cells). This consumes the accumulated sums."""
        histograms = self._search.empty_histograms(self._n_nodes)
        offsets = self._search.offsets
        for bundle in self._bundles:
            packed, *hessians = self._sums.pop(0)
            joint = np.array([packed.real, packed.imag, *hessians]).reshape(
                *histograms.shape[:2], -1
            )
            for feature in bundle:
                by_bin = joint.reshape(*histograms.shape[:2], self._n_bins[feature], -1)
                histograms[:, :, offsets[feature] : offsets[feature + 1]], joint = (
                    by_bin.sum(axis=3),
                    by_bin.sum(axis=2),
                )
        return histograms


class TreeBuilder:
    """Builds trees level by level from the ``start`` nodes.

    Pass the splits of the ``open`` nodes to ``absorb`` until none remain. Of two open siblings, only the one with fewer
    rows needs histograms. Those nodes are listed in ``wanted``.
    """

    def __init__(self, search: SplitSearch, start: LevelNodes) -> None:
        self.search = search
        self.level = int(start.node[0]).bit_length() - 1
        self.open = self.wanted = start
        self.splits = np.empty(0, SPLIT_DTYPE)
        self._started = start.tree

    def absorb(self, splits: np.ndarray) -> None:
        """Apply the splits and advance one level. ``wanted`` nodes follow the order of their parents in ``splits``."""
        self.splits = np.concatenate([self.splits, splits])
        expandable = splits[self.search.goes_on(splits)]
        child_sizes = expandable["sums"][:, :, ROWS]
        self.wanted = LevelNodes(
            expandable["tree"],
            2 * expandable["node"] + child_sizes.argmin(axis=1),
            child_sizes.min(axis=1),
        )
        siblings = LevelNodes(
            self.wanted.tree, self.wanted.node ^ 1, child_sizes.max(axis=1)
        )
        self.open = LevelNodes(*map(np.concatenate, zip(self.wanted, siblings)))
        self.level += 1

    def route_to(self, nodes: LevelNodes) -> FullTrees:
        """Return the partial trees, set up to predict the index in ``nodes`` of the node a row reaches, or -1."""
        node_indices = np.full(
            (len(self.search.rules.depth), 1 << self.level), -1, np.int32
        )
        node_indices[nodes.tree, nodes.node - node_indices.shape[1]] = np.arange(
            len(nodes.tree)
        )
        return _build_full_trees(self.splits, node_indices)

    def graft(self, splits: np.ndarray) -> None:
        """Merge in all remaining splits from the builders that completed the open nodes."""
        self.splits = np.concatenate([self.splits, splits])
        self.open = self.wanted = self.open.take(np.empty(0, np.intp))

    def finish(
        self, compute_leaf_sums: Callable[[FullTrees], np.ndarray]
    ) -> tuple[FullTrees, np.ndarray]:
        """Return the trees with Newton steps as leaf values, and their gains with shape (trees, features).

        If the splits do not provide every leaf's gradient and hessian, ``compute_leaf_sums`` is called with trees that
        predict leaf IDs to obtain the missing sums.
        """
        rules = self.search.rules
        splits = _prune_best_first(
            self.splits[np.argsort(self.splits["node"])], rules.max_leaves
        )
        gains = np.zeros((len(rules.depth), self.search.n_features))
        np.add.at(gains, (splits["tree"], splits["feature"]), splits["gain"])
        sums = np.zeros((len(rules.depth), 1, 3))
        sums[self._started] = np.nan
        for level in range(rules.depth.max()):
            child_sums = np.stack([sums, np.zeros_like(sums)], axis=2)
            level_splits = splits[splits["node"] >> level == 1]
            child_sums[level_splits["tree"], level_splits["node"] - (1 << level)] = (
                level_splits["sums"]
            )
            sums = child_sums.reshape(len(sums), -1, 3)
        gradients = sums[:, :, GRADIENT]
        hessians = sums[:, :, HESSIAN]
        if (is_missing := np.isnan(hessians)).any():
            leaf_ids = np.where(
                is_missing, np.arange(is_missing.size).reshape(is_missing.shape), -1
            )
            gradients[is_missing], hessians[is_missing] = compute_leaf_sums(
                _build_full_trees(splits, leaf_ids)
            )[:, is_missing.ravel()]
        curvature = hessians + rules.l2[:, None]
        newton_steps = np.divide(
            -gradients, curvature, out=np.zeros_like(curvature), where=curvature > 0
        )
        return _build_full_trees(splits, rules.rate[:, None] * newton_steps), gains


def _traverse_trees(goes_right: np.ndarray) -> np.ndarray:
    """Return the node each row reaches after all the split decisions in ``goes_right``, shaped (trees, nodes, rows)."""
    n_nodes = goes_right.shape[1]
    decisions = goes_right.view(np.uint8)
    final_nodes = np.arange(n_nodes, 2 * n_nodes, dtype=np.uint8)[None, :, None]
    while n_nodes := n_nodes // 2:
        left = final_nodes[:, ::2]
        right = final_nodes[:, 1::2]
        final_nodes = left + decisions[:, n_nodes : 2 * n_nodes] * (right - left)
    return final_nodes[:, 0].astype(np.intp)


def _find_best_split_cells(
    left: np.ndarray, rules: TreeConstraints
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best cell to split after and its gain for each node, with a gain of 0 if no valid split helps.

    ``left`` holds the nodes' cumulative histograms and is overwritten.
    """
    total = left[:, :, -1:].copy()
    right = total - left

    def score(sums: np.ndarray) -> np.ndarray:
        weight = (
            np.where(rules.second_order, sums[HESSIAN], sums[ROWS])
            if rules.second_order.any()
            else sums[ROWS]
        )
        weight += np.maximum(rules.l2, 1e-100)
        return np.divide(
            np.square(sums[GRADIENT], out=sums[GRADIENT]), weight, out=weight
        )

    is_invalid = np.minimum(left[ROWS], right[ROWS]) < rules.min_leaf.astype(float)
    if rules.min_hessian.any():
        is_invalid |= np.minimum(left[HESSIAN], right[HESSIAN]) < rules.min_hessian
    scores = score(left)
    scores += score(right)
    np.copyto(scores, 0, where=is_invalid)
    cells = scores.argmax(axis=1)
    parent_scores = score(total)[:, 0]
    best_scores = scores[np.arange(len(cells)), cells]
    return cells, np.where(
        best_scores > parent_scores * (1 + 1e-12), best_scores - parent_scores, 0
    )


def _build_full_trees(splits: np.ndarray, leaf_values: np.ndarray) -> FullTrees:
    feature = np.zeros(leaf_values.shape, np.int16)
    threshold = np.full(leaf_values.shape, MAX_BINS, np.uint8)
    feature[splits["tree"], splits["node"]] = splits["feature"]
    threshold[splits["tree"], splits["node"]] = splits["threshold"]
    return FullTrees(feature, threshold, leaf_values)


def _prune_best_first(splits: np.ndarray, max_leaves: np.ndarray) -> np.ndarray:
    """Keep only the splits that best-first (leaf-wise) growth would make, up to each tree's ``max_leaves``.

    A node's split does not depend on when it is made, so growing level-wise and pruning afterwards gives the same tree
    with one pass per level instead of one per leaf.
    """
    keep_mask = np.ones(len(splits), bool)
    for tree in np.flatnonzero(
        np.bincount(splits["tree"], minlength=len(max_leaves)) >= max_leaves
    ):
        unused_splits = {
            int(splits["node"][i]): i for i in np.flatnonzero(splits["tree"] == tree)
        }
        frontier = [(0.0, 1)]
        for _ in range(max_leaves[tree] - 1):
            _, node = heapq.heappop(frontier)
            del unused_splits[node]
            for child in unused_splits.keys() & {2 * node, 2 * node + 1}:
                heapq.heappush(frontier, (-splits["gain"][unused_splits[child]], child))
        keep_mask[list(unused_splits.values())] = False
    return splits[keep_mask]

"""A random forest of fully grown trees, trained and stored on the cluster.

Fully grown trees have about as many nodes as training rows, which rules out MLlib's forest because it holds every node
in one process. Here only each tree's upper levels (its top tree) are collected, using splits found from histograms over
all blocks. Once a node is small enough, its rows are shuffled to a task that builds the subtree locally (Panda et al.,
2009). The subtrees remain in a distributed table.

Different top trees route a row to different tasks, so on a large table the shuffle would grow with the number of trees.
In that case, groups of trees share one top tree, called a trunk (Gieseke and Igel, 2018). Each row is shuffled once per
trunk, and the receiving task builds a subtree for every tree in the group.

A row's bootstrap count is derived from a hash of its key, and a node's candidate features from a hash of its path from
the root. The forest therefore does not depend on where nodes are split or how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrisk.models.base import Classifier, TrainingSet
from wardrisk.models.forest_model import ForestModel, TopTree
from wardrisk.models.forest_rows import ALL_TOP_TREES, ForestRows, RoutingTable
from wardrisk.models.gini_trees import (
    NODE_SPLIT_DTYPE,
    GiniTreeBuilder,
    ClassHistogram,
    find_best_splits,
    codes_per_node,
    count_classes,
)
from wardrisk.models.numerics import row_slices
from wardrisk.models.trees import MAX_BINS, SLICE_ROWS, Binning, Tree
from wardrisk.operators.parcels import hash_keys
from wardrisk.workspace import materialize

# A node's histogram has about this many entries, so an unshared top tree splits nodes with more rows from histograms,
# until it has roughly SUBTREES_PER_TREE subtrees.
HISTOGRAM_BATCH_ROWS = 4_096
SUBTREES_PER_TREE = 64
NODES_PER_SPLIT_TASK = 64

# A task's histograms stay small only while its rows span few nodes. Repartition by node once a top tree's open node
# count has grown by this factor since the last repartition.
NODES_PER_DEAL = 128

# Spread the subtrees over this many tasks even if the table fits in one.
MIN_TASKS = 16

# Maximum number of full-size subtrees across all top trees. This limits the top tree broadcasts to a few hundred
# megabytes and allows 400 billion rows with the default settings.
MAX_BRANCHES = 1 << 22

# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])

_SUBTREE_SCHEMA = (
    "tree int, top int, node int, branch binary, n_bytes bigint, decrease array<double>"
)


@dataclass(eq=False)
class RandomForest(Classifier):
    """Random forest using Poisson bootstrap samples and Gini impurity, with sqrt(n_features) candidates per split.

    Nodes with more than ``trunk_rows`` rows belong to one of ``trunks`` top trees shared by groups of trees. These also
    split on random features, but without bootstrapping. With one trunk per tree, trees are independent at any data size.

    ``branch_rows`` is the maximum number of rows per task, unless a leaf of a trunk has more. It does not affect
    the fitted model.
    """

    trees: int = 100
    max_depth: int = 30
    max_bins: int = MAX_BINS
    trunks: int = 10
    trunk_rows: int = 1_000_000
    branch_rows: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        super().__post_init__()
        if min(self.trees, self.max_depth, self.trunks, self.trunk_rows) < 1:
            raise ValueError(
                "trees, max_depth, trunks and trunk_rows must be at least 1"
            )

    def fit_on(self, data: TrainingSet) -> ForestModel:
        n_rows = data.blocks.n_rows
        n_features = len(data.features)
        n_tops = (
            min(self.trees, self.trunks) if n_rows > self.trunk_rows else self.trees
        )
        plan = _TaskConfig(
            self.seed,
            self.trees,
            n_tops,
            n_features,
            max(1, math.isqrt(n_features)),
            self.max_depth,
        )
        unshared_subtree_rows = min(
            self.branch_rows, max(HISTOGRAM_BATCH_ROWS, n_rows // SUBTREES_PER_TREE)
        )
        max_subtree_rows = (
            self.trunk_rows if plan.shares_tops else unshared_subtree_rows
        )
        if n_tops * n_rows > MAX_BRANCHES * max(max_subtree_rows, 1):
            raise ValueError(
                "the tops would be too large to broadcast: raise trunk_rows and branch_rows"
            )

        binning = Binning.fit(data.blocks, self.max_bins)
        with ForestRows(data.blocks, binning, plan.copies_in_top) as rows:
            builders = _grow_top_trees(rows, plan, max_subtree_rows)
            # A task receives each row only once, so it can build any number of subtrees if the whole table fits in it.
            task_capacity = (
                self.branch_rows
                if n_rows > self.branch_rows
                else n_rows * n_tops // MIN_TASKS
            )
            subtrees_df = _grow_subtrees(rows, plan, builders, task_capacity)
        top_trees = [
            TopTree(
                top_id,
                list(plan.trees_of(top_id)),
                builder.tree,
                np.array(list(builder.set_aside), int),
            )
            for top_id, builder in builders.items()
        ]
        impurity_decrease = sum(
            len(top.trees) * builders[top.number].decrease for top in top_trees
        )
        return ForestModel(
            data.features,
            binning,
            data.roles.key,
            top_trees,
            subtrees_df,
            impurity_decrease,
        )


@dataclass(frozen=True)
class _TaskConfig:
    """Training settings sent to executor tasks."""

    seed: int
    n_trees: int
    n_tops: int
    n_features: int
    n_candidates: int
    max_depth: int

    @property
    def shares_tops(self) -> bool:
        return self.n_tops < self.n_trees

    def trees_of(self, top: int) -> range:
        return range(top, self.n_trees, self.n_tops)

    def bootstrap(self, keys: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's count in a tree's bootstrap sample."""
        counts = np.empty(len(keys), np.uint8)
        for chunk in row_slices(len(keys), 1, SLICE_ROWS):
            counts[chunk] = np.searchsorted(
                _POISSON_CDF,
                hash_keys(hash_keys(keys[chunk]) ^ ~self.root_path(tree)) / 2.0**64,
            )
        return counts

    def sample(
        self, keys: np.ndarray, mask: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the rows selected by ``mask`` that are in a tree's bootstrap sample."""
        indices = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))[mask]
        counts = np.empty(len(indices), np.uint8)
        for chunk in row_slices(len(indices), 1, SLICE_ROWS):
            counts[chunk] = self.bootstrap(keys[indices[chunk]], tree)
        return indices[counts > 0], counts[counts > 0]

    def copies_in_top(self, keys: np.ndarray, top: int) -> np.ndarray:
        return (
            np.ones(len(keys), np.uint8)
            if self.shares_tops
            else self.bootstrap(keys, top)
        )

    def own_path(self, path: np.uint64, tree: int) -> np.uint64:
        """Return a subtree root's path hash, salted per tree under a shared top tree so each samples different features."""
        return path ^ self.root_path(tree) if self.shares_tops else path

    def root_path(self, tree: int) -> np.uint64:
        return hash_keys(hash_keys(np.array([self.seed])) + np.uint64(tree))[0]

    def growth(
        self, path: np.uint64, depth: int, set_aside_rows: int
    ) -> GiniTreeBuilder:
        return GiniTreeBuilder(
            path,
            self.n_features,
            self.n_candidates,
            self.max_depth - depth,
            set_aside_rows,
        )


def _grow_top_trees(
    rows: ForestRows, plan: _TaskConfig, branch_rows: int
) -> dict[int, GiniTreeBuilder]:
    """Grow all top trees level by level until no node left to split has more than ``branch_rows`` rows.

    Partial histograms are aggregated and splits selected on the executors; only the splits are collected. A tree with
    an empty bootstrap sample, which can happen on very small datasets, is omitted.
    """

    def choose_splits(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("code")
        splits = find_best_splits(
            ClassHistogram(histogram["code"].to_numpy(), histogram["rows"].to_numpy()),
            plan.n_candidates,
        )
        return (
            histogram.select(["top", "choice"])
            .slice(0, 1)
            .append_column("splits", [[splits.tobytes()]])
        )

    builders: dict[int, GiniTreeBuilder] = {}
    active = {
        top_id: plan.growth(plan.root_path(top_id), 0, branch_rows)
        for top_id in range(plan.n_tops)
    }
    n_open_at_repartition = 1
    while active:
        if (
            n_open := max(len(builder.open) for builder in active.values())
        ) >= NODES_PER_DEAL * n_open_at_repartition:
            unfinished = (
                (top, *node)
                for top, builder in builders.items()
                for node in builder.unfinished()
            )
            rows.deal_by_node(_get_trees(builders), unfinished)
            n_open_at_repartition = n_open
        frontiers = rows.broadcast(
            {
                top: (builder.tree, builder.open, builder.candidates)
                for top, builder in active.items()
            }
        )
        histograms_df = rows.to_frame(
            partial(_compute_partial_histograms, plan, frontiers),
            "top int, choice int, code bigint, rows bigint",
        )
        totals_df = histograms_df.groupBy("top", "choice", "code").agg(
            F.sum("rows").alias("rows")
        )
        splits_df = totals_df.groupBy("top", "choice").applyInArrow(
            choose_splits, "top int, choice int, splits binary"
        )
        for top_id, split_rows in groupby(
            sorted(splits_df.collect()), lambda row: row.top
        ):
            active[top_id].absorb(
                np.frombuffer(
                    b"".join(row.splits for row in split_rows), NODE_SPLIT_DTYPE
                )
            )
            builders[top_id] = active[top_id]
        frontiers.destroy()
        active = {
            top_id: builder for top_id, builder in builders.items() if len(builder.open)
        }
    return builders


def _compute_partial_histograms(
    plan: _TaskConfig, frontiers: Broadcast, served: int, rows: np.ndarray
) -> Iterator[dict]:
    bins = np.ascontiguousarray(rows["bins"])
    labels = rows["label"]
    for top, (tree, open_nodes, candidates) in frontiers.value.items():
        if served not in (top, ALL_TOP_TREES):
            continue
        node_indices = tree.places_among(open_nodes, tree.locate(bins))
        counts = plan.copies_in_top(rows["key"], top)
        if len(active := np.flatnonzero((counts > 0) & (node_indices >= 0))):
            histogram = count_classes(
                bins[active],
                labels[active],
                counts[active],
                node_indices[active],
                candidates,
            )
            batch_ids, codes = np.divmod(
                histogram.codes,
                NODES_PER_SPLIT_TASK * codes_per_node(plan.n_candidates),
            )
            yield {
                "top": np.full(len(codes), top),
                "choice": batch_ids,
                "code": codes,
                "rows": histogram.counts,
            }


def _grow_subtrees(
    rows: ForestRows,
    plan: _TaskConfig,
    builders: Mapping[int, GiniTreeBuilder],
    task_capacity: int,
) -> DataFrame:
    """Return a DataFrame of all subtrees, built in tasks sized for ``task_capacity`` rows."""
    sizes = [
        (top, node, subtree.n_rows)
        for top, builder in builders.items()
        for node, subtree in builder.set_aside.items()
    ]
    routes = rows.broadcast(
        RoutingTable.packing(_get_trees(builders), sizes, task_capacity)
    )
    starts = rows.broadcast(
        {top: builder.branch_starts() for top, builder in builders.items()}
    )
    subtrees_df = materialize(
        rows.by_task(
            routes, partial(_grow_task_subtrees, plan, routes, starts), _SUBTREE_SCHEMA
        )
    )
    routes.destroy()
    starts.destroy()
    return subtrees_df


def _grow_task_subtrees(
    plan: _TaskConfig,
    routes: Broadcast,
    starts: Broadcast,
    task: int,
    served: int,
    rows: np.ndarray,
) -> Iterator[tuple]:
    """Build one task's subtrees. Only rows are shuffled: nodes are derived from the top trees, and samples from row keys."""
    # Each row's byte layout starts with its bins, followed by its label.
    row_bytes = rows.view(np.uint8).reshape(len(rows), -1)
    for top in routes.value.tops_of(task) if served == ALL_TOP_TREES else [served]:
        tree, (depths, paths) = routes.value.trees[top], starts.value[top]
        node_ids = tree.locate(row_bytes).astype(np.min_scalar_type(len(tree)))
        for node, tree_id in product(
            np.flatnonzero(routes.value.tasks[top] == task).tolist(), plan.trees_of(top)
        ):
            builder = plan.growth(
                plan.own_path(paths[node], tree_id), depths[node], set_aside_rows=0
            )
            builder.tree.value[0] = tree.value[node]
            sample, counts = plan.sample(rows["key"], node_ids == node, tree_id)
            if len(sample):
                builder.finish(row_bytes, sample, counts)
            encoded = builder.tree.to_bytes()
            yield tree_id, top, node, encoded, len(encoded), builder.decrease


def _get_trees(builders: Mapping[int, GiniTreeBuilder]) -> dict[int, Tree]:
    return {top: builder.tree for top, builder in builders.items()}

"""Spark jobs that train gradient-boosted trees for a batch of fits.

Each tree level is one job in which tasks compute partial histograms, whose size depends on the number of nodes and bins
but not rows. The histograms are shuffled by node and merged to find the best splits, and only the splits are collected.
This becomes inefficient deep in a tree, where a small node's rows are smaller than its remaining histograms. The rows
of such nodes are shuffled instead, and their subtrees are built locally in tasks (Panda et al., 2009). Both strategies
select the same splits, and a tree needs at most one job per level plus one.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardrisk.models.boosting_rows import BoostingRows, NodeAssignments
from wardrisk.models.gradient_trees import (
    HESSIAN,
    SPLIT_DTYPE,
    FullTrees,
    TreeBuilder,
    LevelNodes,
    SplitSearch,
    BundledHistograms,
    log_loss_derivatives,
)
from wardrisk.models.numerics import row_slices
from wardrisk.operators.parcels import group_indices_by_value, unpack_payloads
from wardrisk.workspace import checkpoint, release

# Maximum rows in a node whose subtree is built locally, and the approximate limit on such rows per task.
BRANCH_ROWS = 32_768
MAX_TASK_ROWS = 1 << 20

# Within a task, small nodes are trained together in groups of up to roughly this many rows.
GROUP_ROWS = 16_384

# A shuffle costs about two passes, so rows are shuffled only when more than two levels remain.
MIN_SUBTREE_LEVELS = 3

# Histogram memory limit per task. A level that exceeds it is split across several tasks per block.
HISTOGRAM_BYTES_PER_TASK = 128 << 20

# Collect a level's partial histograms to the driver to avoid a shuffle if their total size is within the first limit.
# The second limit caps the total collected for a batch of fits, regardless of the number of trees.
COLLECTED_BYTES = 24 << 20
COLLECTED_BYTES_IN_ALL = 256 << 20

# Once the fits total this many levels, an extra pass for leaf statistics is cheaper than hessians in every histogram.
LEVELS_PER_EXTRA_PASS = 32

NODES_PER_SPLIT_TASK = 16

# Task startup costs about as much as merging this many bytes of partial histograms.
REPORTED_BYTES_PER_TASK = 8 << 20

# A node's histograms: either one task's partial result, or the merged result together with the node's split.
_HISTOGRAM_SCHEMA = (
    StructType()
    .add("tree", "integer")
    .add("node", "integer")
    .add("sums", "binary")
    .add("split", "binary")
)
_LEAF_STATS_SCHEMA = (
    StructType().add("leaf", "long").add("gradient", "double").add("hessian", "double")
)
_PAYLOAD_SCHEMA = (
    StructType().add("task", "integer").add("bins", "binary").add("visits", "binary")
)
_SPLITS_SCHEMA = StructType().add("splits", "binary")
_ASSIGNMENT_DTYPE = np.dtype(
    [("row", "i4"), ("place", "i4"), ("margin", "f8"), ("label", "u1")]
)


def fit_boosted_trees(
    rows: BoostingRows, search: SplitSearch, n_trees: np.ndarray
) -> tuple[list[FullTrees], np.ndarray]:
    """Train all fits and return the trees of each boosting iteration and the split gains, shaped (fits, features)."""
    if search.rules.depth.sum() >= LEVELS_PER_EXTRA_PASS:
        search = search.without_idle_hessians()
    stages = []
    gains = 0
    collect_budget = COLLECTED_BYTES_IN_ALL
    for iteration in range(n_trees.max()):
        if stages:
            rows.add(stages[-1])
        active_fits = np.flatnonzero(n_trees > iteration)
        builder = TreeBuilder(
            search,
            LevelNodes(
                active_fits,
                np.ones_like(active_fits),
                np.full_like(active_fits, rows.n_rows),
            ),
        )
        collect_budget = _grow_levels(builder, rows, collect_budget)
        if len(builder.open.tree):
            builder.graft(_grow_subtrees(builder, rows))
        trees, new_gains = builder.finish(partial(_aggregate_leaf_stats, rows))
        stages.append(trees)
        gains += new_gains
    return stages, gains


def _grow_levels(builder: TreeBuilder, rows: BoostingRows, collect_budget: int) -> int:
    """Split nodes level by level from histograms until only local subtrees remain. Roots are always split this way.

    A split node's histograms are retained until the next level, where they are combined with its smaller child's.
    Collects at most ``collect_budget`` bytes of histograms and returns the remaining budget.
    """
    search = builder.search
    collected = []
    checkpoints = []
    try:
        while len(builder.wanted.tree) and not _only_subtrees_remain(builder):
            histograms_df, n_bytes = (
                _compute_partial_histograms(builder, rows),
                len(builder.wanted.tree) * search.node_bytes,
            )
            if not checkpoints and rows.n_tasks * n_bytes <= min(
                COLLECTED_BYTES, collect_budget
            ):
                collect_budget -= rows.n_tasks * n_bytes
                best_splits = pa.Table.from_batches(
                    _choose_splits(
                        [*histograms_df.toArrow().to_batches(), *collected], search
                    )
                )
                collected = best_splits.drop_null().to_batches()
            else:
                if checkpoints:
                    histograms_df = histograms_df.union(
                        checkpoints[-1].where("sums IS NOT NULL")
                    )
                elif collected:
                    histograms_df = histograms_df.union(
                        rows.spark.createDataFrame(pa.Table.from_batches(collected))
                    )
                level_df = _choose_on_executors(
                    histograms_df, search, n_bytes, rows.n_tasks
                )
                if builder.level + 1 < search.rules.depth.max():
                    # Checkpoint because Spark misses the cache in a union of two DataFrames with the same source. It would
                    # recompute all previous levels and replay each margin update in a separate worker.
                    checkpoints.append(level_df := checkpoint(level_df))
                    release(*checkpoints[:-1])
                best_splits = level_df.select("split").toArrow()
            builder.absorb(unpack_payloads(best_splits["split"], SPLIT_DTYPE))
    finally:
        release(*checkpoints)
    return collect_budget


def _only_subtrees_remain(builder: TreeBuilder) -> bool:
    levels_left = builder.search.rules.depth.max() - builder.level
    return (
        builder.level > 0
        and levels_left >= MIN_SUBTREE_LEVELS
        and builder.open.n_rows.max() <= BRANCH_ROWS
    )


def _compute_partial_histograms(builder: TreeBuilder, rows: BoostingRows) -> DataFrame:
    """Compute per-task partial histograms for the nodes in ``builder.wanted``."""
    search, n_rows = builder.search, rows.n_rows

    def build_histograms(
        nodes: LevelNodes, assignment_batches: Iterator[NodeAssignments]
    ) -> Iterator[dict]:
        accumulator = BundledHistograms(search, len(nodes.tree))
        for bins, row, node_index, margin, label in assignment_batches:
            accumulator.add(
                bins, row, log_loss_derivatives(margin, label, n_rows), node_index
            )
        sums = [
            histogram.tobytes() for histogram in accumulator.histograms().swapaxes(0, 1)
        ]
        yield {
            "tree": nodes.tree,
            "node": nodes.node,
            "sums": sums,
            "split": [None] * len(sums),
        }

    node_batches = map(
        builder.wanted.take,
        row_slices(
            len(builder.wanted.tree), search.node_bytes, HISTOGRAM_BYTES_PER_TASK
        ),
    )
    dfs = (
        rows.visit(
            builder.route_to(nodes), partial(build_histograms, nodes), _HISTOGRAM_SCHEMA
        )
        for nodes in node_batches
    )
    return reduce(DataFrame.union, dfs)


def _choose_on_executors(
    reports: DataFrame, search: SplitSearch, n_bytes: int, n_reporting: int
) -> DataFrame:
    """Repartition the histograms by parent node and find the best splits on the executors.

    A task holds the histograms of both its nodes and their parents. Each set takes ``n_bytes`` for the whole level.
    """
    n_cores = reports.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(
        n_cores,
        n_bytes // search.node_bytes,
        ceil(n_reporting * n_bytes / REPORTED_BYTES_PER_TASK),
    )
    keyed_df = reports.selectExpr(
        "*", "if(split IS NULL, shiftright(node, 1), node) AS parent"
    )
    partitioned_df = keyed_df.repartition(
        max(min_partitions, ceil(2 * n_bytes / HISTOGRAM_BYTES_PER_TASK)),
        "tree",
        "parent",
    )
    return partitioned_df.mapInArrow(
        partial(_choose_splits, search=search), _HISTOGRAM_SCHEMA
    )


def _choose_splits(
    batches: Iterable[pa.RecordBatch], search: SplitSearch
) -> Iterator[pa.RecordBatch]:
    """Merge partial histograms incrementally and yield the best splits for those nodes and their siblings."""
    node_sums, parent_sums = {}, {}
    for batch in batches:
        for tree, node, sums, split in zip(
            *batch.select(["tree", "node", "sums", "split"]).columns
        ):
            values, key = np.frombuffer(sums.as_buffer()).reshape(
                search.n_statistics, -1
            ), (tree.as_py(), node.as_py())
            totals = parent_sums if split.is_valid else node_sums
            totals[key] = values + totals.get(key, 0)
    for keys in batched(node_sums, NODES_PER_SPLIT_TASK):
        parents = (
            np.stack([parent_sums[tree, node // 2] for tree, node in keys], axis=1)
            if parent_sums
            else None
        )
        splits, retained = search.choose(
            np.stack([node_sums[key] for key in keys], axis=1),
            *np.transpose(keys),
            parents,
        )
        retained_iter = iter(retained.swapaxes(0, 1))
        sums = [
            next(retained_iter).tobytes() if is_retained else None
            for is_retained in search.goes_on(splits)
        ]
        columns = [
            splits["tree"],
            splits["node"],
            sums,
            [split.tobytes() for split in splits],
        ]
        yield pa.record_batch(columns, to_arrow_schema(_HISTOGRAM_SCHEMA))


def _aggregate_leaf_stats(rows: BoostingRows, route: FullTrees) -> np.ndarray:
    """Sum the gradients and hessians per leaf, using the leaf indices in ``route``."""
    n_leaves, n_rows = route.value.size, rows.n_rows

    def sum_by_leaf(assignment_batches: Iterator[NodeAssignments]) -> Iterator[dict]:
        for batch in assignment_batches:
            leaves = np.flatnonzero(np.bincount(batch.place))
            derivatives = log_loss_derivatives(batch.margin, batch.label, n_rows)
            yield dict(
                zip(
                    _LEAF_STATS_SCHEMA.names,
                    [
                        leaves,
                        *(
                            np.bincount(batch.place, values)[leaves]
                            for values in derivatives
                        ),
                    ],
                )
            )

    leaves, *totals = (
        rows.visit(route, sum_by_leaf, _LEAF_STATS_SCHEMA)
        .groupBy("leaf")
        .sum("gradient", "hessian")
        .toArrow()
        .columns
    )
    sums = np.zeros((2, n_leaves))
    sums[:, leaves.to_numpy()] = [column.to_numpy() for column in totals]
    return sums


def _grow_subtrees(builder: TreeBuilder, rows: BoostingRows) -> np.ndarray:
    """Build the subtrees of the open nodes on the executors and return their splits.

    Nodes that use the same bin layer share tasks, and each row's bins are sent to a task only once.
    """
    nodes = builder.open.take(
        np.lexsort([builder.open.node, rows.fits.layers[builder.open.tree]])
    )
    n_cores = rows.spark.sparkContext.defaultParallelism
    rows_per_task = np.clip(
        ceil(nodes.n_rows.sum() / n_cores), BRANCH_ROWS, MAX_TASK_ROWS
    )
    task_ids = ((np.cumsum(nodes.n_rows) - nodes.n_rows) // rows_per_task).astype(int)
    search = builder.search.without_idle_hessians()
    n_rows = rows.n_rows

    def serialize_by_task(
        assignment_batches: Iterator[NodeAssignments],
    ) -> Iterator[dict]:
        for batch in assignment_batches:
            for task_id, indices in group_indices_by_value(task_ids.take(batch.place)):
                yield {"task": [task_id]} | _serialize_assignments(batch.take(indices))

    def build_subtrees(payloads: pa.Table) -> pa.Table:
        assignments = _deserialize_assignments(payloads, search.n_features)
        groups = group_indices_by_value(_group_nodes(nodes).take(assignments.place))
        return pa.table(
            {
                "splits": [
                    _grow_node_group(
                        assignments.take(indices), nodes, search, n_rows
                    ).tobytes()
                    for _, indices in groups
                ]
            }
        )

    payloads_df = rows.visit(
        builder.route_to(nodes), serialize_by_task, _PAYLOAD_SCHEMA
    ).repartitionById(int(task_ids[-1]) + 1, "task")
    return unpack_payloads(
        payloads_df.groupBy("task")
        .applyInArrow(build_subtrees, _SPLITS_SCHEMA)
        .toArrow()["splits"],
        SPLIT_DTYPE,
    )


def _serialize_assignments(visits: NodeAssignments) -> dict[str, list[bytes]]:
    is_referenced = np.bincount(visits.row, minlength=len(visits.bins)) > 0
    records = np.rec.fromarrays(
        [np.cumsum(is_referenced).take(visits.row) - 1, *visits[2:]], _ASSIGNMENT_DTYPE
    )
    return {
        "bins": [visits.bins[is_referenced].tobytes()],
        "visits": [records.tobytes()],
    }


def _deserialize_assignments(payloads: pa.Table, n_features: int) -> NodeAssignments:
    bin_bytes, record_bytes = (
        np.array([payload.as_buffer().size for payload in payloads[name]])
        for name in ("bins", "visits")
    )
    records = unpack_payloads(payloads["visits"], _ASSIGNMENT_DTYPE)
    rows = records["row"] + ((np.cumsum(bin_bytes) - bin_bytes) // n_features).repeat(
        record_bytes // _ASSIGNMENT_DTYPE.itemsize
    )
    other_fields = (records[name].copy() for name in _ASSIGNMENT_DTYPE.names[1:])
    return NodeAssignments(
        unpack_payloads(payloads["bins"], np.uint8, n_features), rows, *other_fields
    )


def _group_nodes(nodes: LevelNodes) -> np.ndarray:
    """Assign each node a zero-based group ID. Small nodes at the same position in different trees share a group."""
    batch_ids = np.empty_like(nodes.node)
    for _, indices in group_indices_by_value(nodes.node):
        batch_ids[indices] = np.cumsum(nodes.n_rows[indices]) // GROUP_ROWS
    return np.unique([nodes.node, batch_ids], axis=1, return_inverse=True)[1]


def _grow_node_group(
    visits: NodeAssignments, nodes: LevelNodes, search: SplitSearch, n_rows: int
) -> np.ndarray:
    """Build the subtrees of one node group and return their splits, each with its children's hessian sums."""
    derivatives = log_loss_derivatives(visits.margin, visits.label, n_rows)
    hessians = np.zeros((len(search.rules.depth), 2 << search.rules.depth.max()))
    builder = TreeBuilder(search, nodes.take(np.flatnonzero(np.bincount(visits.place))))
    tree_ids, node_ids, _ = nodes.take(visits.place)
    route = builder.route_to(builder.wanted)
    parents = None
    while n_nodes := len(builder.wanted.tree):
        node_indices = route.value.take(((tree_ids - 1) << builder.level) + node_ids)
        active = np.flatnonzero(node_indices >= 0)
        histograms = search.empty_histograms(n_nodes)
        search.count(
            histograms,
            visits.bins,
            visits.row[active],
            derivatives.take(active, axis=1),
            node_indices[active],
        )
        splits, parents = search.choose(
            histograms, builder.wanted.tree, builder.wanted.node, parents
        )
        builder.absorb(splits)
        route = builder.route_to(builder.wanted)
        node_ids = route.descend(visits.bins, visits.row, tree_ids, node_ids)
        np.add.at(
            hessians.ravel(), tree_ids * hessians.shape[1] + node_ids, derivatives[1]
        )

    splits = builder.splits
    splits["sums"][:, :, HESSIAN] = hessians.reshape(len(hessians), -1, 2)[
        splits["tree"], splits["node"]
    ]
    return splits

"""Test the memory overhead of a random forest task beyond its input rows."""

from types import SimpleNamespace

import numpy as np

from tests.support import peak_memory_bytes
from wardrisk.models.forest import _grow_task_subtrees, _TaskConfig
from wardrisk.models.forest_rows import ALL_TOP_TREES, RoutingTable, _row_dtype
from wardrisk.models.trees import Tree


def test_subtree_working_memory_is_smaller_than_its_input():
    rows = np.random.default_rng(0).integers(255, size=(300_000, 61), dtype=np.uint8)
    rows[:, -1] = rows[:, :20].mean(axis=1) > 127
    config = _TaskConfig(
        seed=0, n_trees=1, n_tops=1, n_features=60, n_candidates=7, max_depth=3
    )
    keys = np.arange(len(rows))
    builder = config.growth(config.root_path(0), 0, 0)
    sample_weights = np.ones(len(rows), np.uint8)

    assert (
        peak_memory_bytes(lambda: builder.finish(rows, keys, sample_weights))
        < rows.nbytes
    )
    assert peak_memory_bytes(lambda: builder.tree.locate(rows)) < 2 * keys.nbytes
    assert peak_memory_bytes(lambda: config.bootstrap(keys, 0)) < keys.nbytes
    leaves = builder.tree.locate(rows)
    assert len(set(leaves)) == 8
    assert all(
        builder.tree.value[leaf] == rows[leaves == leaf, -1].mean()
        for leaf in set(leaves)
    )


def test_full_task_overhead_is_under_twenty_bytes_per_row():
    rng = np.random.default_rng(0)
    rows = np.empty(1_000_000, _row_dtype(9))
    rows["bins"], rows["key"] = rng.integers(
        255, size=rows["bins"].shape, dtype=np.uint8
    ), np.arange(len(rows))
    rows["label"] = rows["bins"].mean(axis=1) > 127
    config = _TaskConfig(
        seed=0, n_trees=2, n_tops=1, n_features=9, n_candidates=3, max_depth=4
    )
    routing_broadcast = SimpleNamespace(
        value=RoutingTable.packing({0: Tree.leaf()}, [(0, 0, len(rows))], len(rows))
    )
    roots_broadcast = SimpleNamespace(
        value={0: (np.zeros(1, np.int16), np.ones(1, np.uint64))}
    )
    subtrees = []

    subtree_iter = _grow_task_subtrees(
        config, routing_broadcast, roots_broadcast, 0, ALL_TOP_TREES, rows
    )
    assert peak_memory_bytes(lambda: subtrees.extend(subtree_iter)) < 20 * len(rows)
    assert len(subtrees) == 2
    for tree_id, _, _, tree_bytes, *_ in subtrees:
        tree = Tree.from_bytes(tree_bytes)
        sample_weights = config.bootstrap(rows["key"], tree_id)
        leaves, leaf_idx = np.unique(
            tree.locate(rows["bins"].copy()), return_inverse=True
        )
        assert len(leaves) == 16
        assert (
            tree.value[leaves]
            == np.bincount(leaf_idx, sample_weights * rows["label"])
            / np.bincount(leaf_idx, sample_weights)
        ).all()

"""Test tree traversal and histogram aggregation for gradient-boosted trees."""

from unittest.mock import Mock

import numpy as np
import pytest

from wardrisk.models import gradient_trees
from wardrisk.models.gradient_trees import (
    FullTrees,
    SplitSearch,
    BundledHistograms,
    log_loss_derivatives,
)


@pytest.mark.parametrize(
    ("depth", "n_lookups"), [(0, 0), (1, 0), (3, 0), (5, 0), (6, 1), (9, 4)]
)
@pytest.mark.parametrize("n_rows", [0, 200])
def test_predict_matches_naive_traversal_without_lookups_in_top_levels(
    monkeypatch, depth, n_lookups, n_rows
):
    rng = np.random.default_rng(0)
    shape = (4, 1 << depth)
    trees = FullTrees(
        rng.integers(7, size=shape),
        rng.integers(256, size=shape, dtype=np.uint8),
        rng.random(shape),
    )
    bins = rng.integers(255, size=(n_rows, 7), dtype=np.uint8)

    def traverse(tree: int, row: np.ndarray) -> float:
        node = 1
        for _ in range(depth):
            node = 2 * node + int(
                row[trees.feature[tree, node]] > trees.threshold[tree, node]
            )
        return trees.value[tree, node - (1 << depth)]

    original_descend, lookups = FullTrees.descend, []
    monkeypatch.setattr(
        FullTrees, "descend", lambda *args: lookups.append(1) or original_descend(*args)
    )
    assert trees.predict(bins).tolist() == [
        [traverse(tree, row) for row in bins] for tree in range(4)
    ]
    assert len(lookups) == n_lookups


@pytest.mark.parametrize("n_statistics", [2, 3])
@pytest.mark.parametrize(
    ("n_bins", "n_bundles"),
    [([255], 1), ([1, 255, 1], 1), ([1] * 80, 1), ([255, *[2] * 14, 15, 100, 17], 5)],
)
def test_bundled_histograms_match_unbundled_with_fewer_additions(
    monkeypatch, n_statistics, n_bins, n_bundles
):
    monkeypatch.setattr(gradient_trees, "TALLIED_ROWS", 700)
    rng = np.random.default_rng(0)
    search = SplitSearch(None, np.cumsum([0, *n_bins]), n_statistics)
    bins = rng.integers(n_bins, size=(900, len(n_bins)), dtype=np.uint8)
    row_indices = rng.integers(900, size=2_000)
    derivatives = log_loss_derivatives(
        rng.normal(size=2_000), rng.integers(2, size=2_000), 2_000
    )
    node_indices = rng.integers(3, size=2_000)
    expected = search.empty_histograms(4)
    bundled = BundledHistograms(search, 4)
    search.count(expected, bins, row_indices, derivatives, node_indices)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        bundled.add(bins, row_indices, derivatives, node_indices)
    assert np.array_equal(bundled.histograms(), expected)
    assert sum(
        len(call.args[1]) for call in add_spy.at.call_args_list
    ) == 2_000 * n_bundles * (n_statistics - 1)

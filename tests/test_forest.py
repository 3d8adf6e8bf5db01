"""Test the random forest on tables many times larger than a single task's row limit."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.by_hand import make_cases_df, collect_as_numpy
from tests.support import assert_same_rows, pairwise_auc, list_scratch_dirs
from tests.test_models import make_noisy_cases, fit_predict_probabilities
from wardrisk.models import RandomForest, forest, forest_model, forest_rows, gini_trees
from wardrisk.models.forest_rows import ForestRows

# Serialized row size: five bin indices, a label and a key.
ROW_BYTES = 14


@pytest.fixture
def copies_sent(monkeypatch):
    """Return a function that fits a forest on `n_rows` rows and reports the mean number of shuffles per row."""
    original_send = ForestRows._send
    shuffled_bytes = []

    def send_spy(*args):
        blocks_df = original_send(*args)
        shuffled_bytes.append(blocks_df.agg(F.sum(length("rows"))).first()[0])
        return blocks_df

    def measure_shuffles_per_row(classifier: RandomForest, spark, n_rows: int) -> float:
        shuffled_bytes.clear()
        classifier.fit(make_cases_df(spark, *make_noisy_cases(n_rows)))
        return sum(shuffled_bytes) / ROW_BYTES / n_rows

    monkeypatch.setattr(ForestRows, "_send", send_spy)
    return measure_shuffles_per_row


@pytest.mark.parametrize(("n_trees", "n_rows"), [(6, 2_000), (48, 2_000), (6, 8_000)])
def test_rows_are_shuffled_once_per_top_tree_regardless_of_tree_and_row_count(
    spark, copies_sent, n_trees, n_rows
):
    classifier = RandomForest(
        trees=n_trees, trunks=3, trunk_rows=1_000, branch_rows=1_000
    )
    assert 2.9 < copies_sent(classifier, spark, n_rows) <= 3


def test_small_table_is_shuffled_once_per_task_regardless_of_tree_count(
    spark, copies_sent
):
    assert (
        copies_sent(RandomForest(trees=200, max_depth=3), spark, 500)
        <= forest.MIN_TASKS + 1
    )


def test_shared_top_trees_predict_as_well_as_independent_trees(spark):
    (x, y), (x_test, y_test) = make_noisy_cases(3_000), make_noisy_cases(2_000, seed=1)
    train_df = make_cases_df(spark, x, y)
    test_df = make_cases_df(spark, x_test)
    model = RandomForest(trees=40, trunk_rows=800).fit(train_df)
    assert [len(top_tree.trees) for top_tree in model.tops] == [4] * 10
    independent_auc = pairwise_auc(
        y_test, fit_predict_probabilities(RandomForest(trees=40), train_df, test_df)
    )
    assert (
        pairwise_auc(y_test, collect_as_numpy(model.transform(test_df), "probability"))
        > independent_auc - 0.005
    )
    assert (
        np.mean(collect_as_numpy(model.transform(train_df), "prediction") == y) > 0.995
    )
    importances = model.importances()
    assert (
        importances["f4"]
        == 0
        < importances["f3"]
        < min(importances["f0"], importances["f1"], importances["f2"])
    )


@pytest.mark.parametrize(
    "trunks", [2, 6], ids=["shared trunks", "a trunk for each tree"]
)
def test_partitioning_by_node_and_shuffled_scoring_preserve_predictions(
    spark, monkeypatch, trunks
):
    df = make_cases_df(spark, *make_noisy_cases(600))
    classifier = RandomForest(trees=6, trunks=trunks, trunk_rows=150)
    expected = (
        (classifier if trunks < 6 else RandomForest(trees=6))
        .fit(df)
        .transform(df)
        .toArrow()
    )
    original_method = ForestRows.deal_by_node
    calls = []
    monkeypatch.setattr(
        ForestRows,
        "deal_by_node",
        lambda *args: calls.append(1) or original_method(*args),
    )
    monkeypatch.setattr(forest, "NODES_PER_DEAL", 2)
    monkeypatch.setattr(forest_rows, "DEALT_ROWS", 200)
    monkeypatch.setattr(forest_model, "BATCH_BYTES", 0)
    dirs_before = list_scratch_dirs(spark)
    model = replace(classifier, branch_rows=150).fit(df)
    assert calls and len(list_scratch_dirs(spark) - dirs_before) == 1
    assert_same_rows(model.transform(df), expected, tolerance=0)


def test_fit_raises_when_top_trees_are_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_BRANCHES", 10)
    with pytest.raises(ValueError, match="too large to broadcast"):
        RandomForest(trunk_rows=10).fit(make_cases_df(spark, *make_noisy_cases(100)))


def test_chunked_histograms_bound_memory_and_build_the_same_subtree(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [2] * 8 + [255] * 8, (60_000, 16))
    rows = np.column_stack(
        [bins, bins[:, -1] > rng.integers(0, 255, len(bins))]
    ).astype(np.uint8)
    sample_weights = rng.integers(1, 4, len(rows)).astype(np.uint8)

    def build_tree() -> bytes:
        builder = gini_trees.GiniTreeBuilder(np.uint64(1), 16, 4, 30)
        builder.finish(rows, np.arange(len(rows)), sample_weights)
        return builder.tree.to_bytes()

    tracemalloc.start()
    chunked_tree, (_, peak_bytes) = build_tree(), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 120 * len(rows)
    monkeypatch.setattr(gini_trees, "TALLIED_ROWS", len(rows))
    monkeypatch.setattr(gini_trees, "DENSE_ROWS", 2 * len(rows))
    assert build_tree() == chunked_tree

"""Tests for cross-validation and grid search."""

from dataclasses import replace

import numpy as np
import pytest

from tests.by_hand import make_cases_df, collect_as_numpy
from tests.support import (
    assert_same_rows,
    executed_plan,
    pairwise_auc,
    list_scratch_dirs,
)
from wardrisk.estimators import ColumnRoles
from wardrisk.models import BoostedTrees, boosting_passes, boosting_rows, catalog
from wardrisk.models.base import TrainingSet
from wardrisk.models.boosting import staged_fold_scores
from wardrisk.models.boosting_rows import BoostingRows
from wardrisk.operators.sampling import assign_folds

N_FOLDS = 3


@pytest.fixture(scope="module")
def data(spark):
    """Training set whose label is a noisy XOR of two features, an interaction that decision stumps cannot learn."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 6, (600, 3))
    y = (x[:, 0] > 1) ^ (x[:, 1] > 1) ^ (rng.random(600) < 0.1)
    folds_df = assign_folds(
        make_cases_df(spark, x, y), "aki_outcome", "stay_id", N_FOLDS
    )
    with TrainingSet(folds_df, ColumnRoles()) as training_set:
        yield training_set


def sequential_cv_auc(classifier, df, n_folds=N_FOLDS) -> float:
    models = [classifier.fit(df.where(f"fold <> {fold}")) for fold in range(n_folds)]
    scored_dfs = [
        model.transform(df.where(f"fold = {fold}")) for fold, model in enumerate(models)
    ]
    return np.mean(
        [
            pairwise_auc(*collect_as_numpy(scored_df, "aki_outcome", "probability").T)
            for scored_df in scored_dfs
        ]
    )


def test_grid_search_uses_catalog_gbm_as_base_model():
    assert (
        catalog.BOOSTING_GRID_BASE is catalog.CLASSIFIERS["gbm"]
        and "max_bins" not in catalog.BOOSTING_GRID
    )


@pytest.mark.parametrize(
    ("n_rows", "n_candidates", "passes_per_tree"),
    [(500, 1, 2), (4_000, 1, 9), (12_000, 4, 9)],
)
def test_pass_count_is_bounded_by_tree_depth(
    spark, monkeypatch, n_rows, n_candidates, passes_per_tree
):
    monkeypatch.setattr(boosting_passes, "BRANCH_ROWS", 500 if n_rows == 500 else 50)
    monkeypatch.setattr(boosting_passes, "COLLECTED_BYTES", 0)
    original_visit, passes = BoostingRows.visit, []
    monkeypatch.setattr(
        BoostingRows, "visit", lambda *args: passes.append(1) or original_visit(*args)
    )
    candidates = [
        BoostedTrees(trees=2, depth=8, min_leaf=1 + i) for i in range(n_candidates)
    ]
    x = np.random.default_rng(0).normal(size=(n_rows, 3))
    cases = make_cases_df(spark, x[:, :2], x.sum(axis=1) > 0).selectExpr(
        "*", "stay_id % 5 AS fold"
    )
    with TrainingSet(cases, ColumnRoles()) as training_set:
        BoostedTrees.fit_together(candidates, range(5), training_set)
    assert len(passes) == 2 * passes_per_tree


FIRST_ORDER = [
    BoostedTrees(trees=2, depth=4, min_leaf=5),
    BoostedTrees(trees=5, depth=4, min_leaf=5),
    BoostedTrees(trees=3, depth=4, max_leaves=4),
    BoostedTrees(trees=2, depth=1),
    BoostedTrees(trees=2, depth=4, min_leaf=1000),
]
SECOND_ORDER = [
    BoostedTrees(
        trees=3, depth=3, second_order=True, l2=1.0, min_hessian=1.0, max_bins=4
    ),
    BoostedTrees(trees=3, depth=6, second_order=True, l2=1.0, min_hessian=1.0),
]


@pytest.mark.parametrize(
    "candidates",
    [FIRST_ORDER, FIRST_ORDER[:3] + SECOND_ORDER],
    ids=["first order", "mixed"],
)
def test_trees_are_identical_across_split_finding_strategies(
    data, monkeypatch, candidates
):
    baseline_scores = staged_fold_scores(candidates, data, N_FOLDS).toArrow()
    assert len(baseline_scores) == 5 * 600
    monkeypatch.setattr(boosting_passes, "HISTOGRAM_BYTES_PER_TASK", 10_000)
    for name, limit in [
        ("BRANCH_ROWS", 200),
        ("BRANCH_ROWS", 0),
        ("COLLECTED_BYTES", 0),
        ("BRANCH_ROWS", 600),
    ]:
        monkeypatch.setattr(boosting_passes, name, limit)
        assert_same_rows(
            staged_fold_scores(candidates, data, N_FOLDS), baseline_scores, tolerance=0
        )


def test_bins_are_checkpointed_once_and_joined_to_margins_without_shuffle(
    data, monkeypatch
):
    candidates = [BoostedTrees(trees=7, depth=2)]
    expected = staged_fold_scores(candidates, data, N_FOLDS).toArrow()
    original_checkpoint = boosting_rows.checkpoint
    original_visit = BoostingRows.visit
    checkpointed_columns = []
    plans = []

    def recording_visit(*args):
        result_df = original_visit(*args)
        plans.append(executed_plan(result_df))
        return result_df

    monkeypatch.setattr(boosting_rows, "LEVELS_PER_UPDATE", 1)
    monkeypatch.setattr(boosting_rows, "UPDATES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(
        boosting_rows,
        "checkpoint",
        lambda df: checkpointed_columns.append(set(df.columns))
        or original_checkpoint(df),
    )
    monkeypatch.setattr(BoostingRows, "visit", recording_visit)
    assert_same_rows(
        staged_fold_scores(candidates, data, N_FOLDS), expected, tolerance=0
    )
    assert checkpointed_columns == [
        {"number", "bins", "y", "fold"},
        {"number", "margins"},
        {"number", "margins"},
    ]
    assert "Join" in plans[-1] and "Exchange" not in str(plans)
    assert data.df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


def test_each_level_is_computed_once_when_executors_choose_splits(
    spark, data, monkeypatch
):
    monkeypatch.setattr(boosting_passes, "BRANCH_ROWS", 0)
    monkeypatch.setattr(boosting_passes, "COLLECTED_BYTES", 0)
    original_visit = BoostingRows.visit
    task_count = spark.sparkContext.accumulator(0)
    initial_scratch_dirs = list_scratch_dirs(spark)

    def counting_visit(rows, route, task_fn, schema):
        return original_visit(
            rows, route, lambda batches: task_count.add(1) or task_fn(batches), schema
        )

    monkeypatch.setattr(BoostingRows, "visit", counting_visit)
    BoostedTrees(trees=1, depth=3).fit_on(data)
    assert task_count.value == 3 * data.blocks.n_tasks
    assert list_scratch_dirs(spark) <= initial_scratch_dirs


def test_split_finding_task_count_scales_with_partial_result_size(
    spark, data, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(boosting_passes, "COLLECTED_BYTES", 0)
    original_choose = boosting_passes._choose_on_executors
    partition_counts = []
    candidates = [BoostedTrees(trees=1, depth=2)]

    def recording_choose(*args):
        level_df = original_choose(*args)
        partition_counts.append(level_df.rdd.getNumPartitions())
        return level_df

    monkeypatch.setattr(boosting_passes, "_choose_on_executors", recording_choose)
    single_task_scores = staged_fold_scores(candidates, data, N_FOLDS).toArrow()
    assert partition_counts == [1, 1]
    monkeypatch.setattr(boosting_passes, "REPORTED_BYTES_PER_TASK", 1)
    assert_same_rows(
        staged_fold_scores(candidates, data, N_FOLDS), single_task_scores, tolerance=0
    )
    assert partition_counts[2:] == [N_FOLDS, N_FOLDS]

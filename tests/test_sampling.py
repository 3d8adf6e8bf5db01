"""Test stratified train/test splits and cross-validation folds."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.support import LARGE_DATA_CONF, collect_by_key, sql_settings
from wardrisk.operators.sampling import (
    assign_folds,
    assign_split,
    fold_sizes,
    stratified_train_sizes,
)


def make_cases_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).select(
        "id", (col("id") >= negatives).cast("int").alias("label")
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "test_rows"),
    [
        (60, 40, (18, 12)),
        (5, 5, (1, 2)),
        (7, 0, (3, 0)),
        (0, 1, (0, 1)),
        (1, 1, (0, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_split_counts(spark, negatives, positives, test_rows):
    rows = assign_split(
        make_cases_df(spark, negatives, positives), "label", "id"
    ).collect()
    assert len(rows) == negatives + positives
    assert (
        tuple(
            sum(row.split == "test" and row.label == label for row in rows)
            for label in (0, 1)
        )
        == test_rows
    )
    assert all(row.class_test_rows == test_rows[row.label] for row in rows)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_cases_df(spark, 600, 400)
    baseline = collect_by_key(assign_split(df, "label", "id"), "id", "split")
    with sql_settings(spark, LARGE_DATA_CONF):
        assert (
            collect_by_key(
                assign_split(df.orderBy(desc("id")).repartition(5), "label", "id"),
                "id",
                "split",
            )
            == baseline
        )
    assert (
        collect_by_key(assign_split(df, "label", "id", seed=1), "id", "split")
        != baseline
    )


def test_folds_are_contiguous_and_sized_round_robin_across_classes(spark):
    folds = collect_by_key(
        assign_folds(make_cases_df(spark, 7, 4), "label", "id"), "id", "fold"
    )
    assert [folds[row_id] for row_id in range(11)] == [0, 0, 1, 1, 2, 3, 4] + [
        0,
        2,
        3,
        4,
    ]


def test_split_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        assign_split(spark.range(5).withColumn("label", col("id")), "label", "id")


@settings(database=None)
@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_train_and_fold_sizes_sum_to_expected_totals(negatives, positives):
    class_counts = {0: negatives, 1: positives}
    total = negatives + positives
    train_sizes = stratified_train_sizes(class_counts, 0.3)
    assert sum(train_sizes.values()) == 7 * total // 10
    assert all(0 <= train_sizes[label] <= class_counts[label] for label in class_counts)

    sizes = np.array(list(fold_sizes(class_counts, 5).values()))
    assert sizes.sum(axis=1).tolist() == [negatives, positives]
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1

"""Tests for how much data model training and scoring collect to the driver."""

import numpy as np
import pytest

from tests.by_hand import make_cases_df
from tests.support import assert_same_rows
from tests.test_models import make_noisy_cases
from wardrisk import models
from wardrisk.operators import blocks


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the Arrow tables collected to the driver, and force rows to be split across many blocks."""
    df_class, tables = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df, to_arrow=df_class.toArrow: tables.append(to_arrow(df)) or tables[-1],
    )
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 50)
    monkeypatch.setattr(blocks, "MAX_BLOCKS_PER_TASK", 1)
    return tables


def test_multi_batch_forest_is_not_collected_to_driver(spark, monkeypatch):
    df = make_cases_df(spark, *make_noisy_cases(300))
    model = models.RandomForest(trees=12).fit(df)
    expected = model.transform(df).toArrow()
    monkeypatch.setattr(models.forest_model, "BATCH_BYTES", 3000)
    monkeypatch.setattr(models.forest_model, "MIN_TOPS_PER_BATCH", 1)
    monkeypatch.setattr(
        type(model),
        "_whole_trees",
        lambda *args: pytest.fail("the trees were collected"),
    )
    assert_same_rows(model.transform(df), expected, tolerance=0)


def test_boosting_keeps_collected_histograms_within_byte_limit(
    spark, monkeypatch, collected
):
    def histogram_bytes() -> int:
        return sum(
            len(sums)
            for table in collected
            if "sums" in table.column_names
            for sums in table["sums"].to_pylist()
        )

    df = make_cases_df(spark, *make_noisy_cases(300))
    classifier = models.BoostedTrees(trees=4, depth=2)
    expected = classifier.fit(df).transform(df).toArrow()
    max_bytes = histogram_bytes() // 2 - 1
    monkeypatch.setattr(models.boosting_passes, "COLLECTED_BYTES_IN_ALL", max_bytes)
    collected.clear()
    assert_same_rows(classifier.fit(df).transform(df), expected, tolerance=0)
    assert 0 < histogram_bytes() <= max_bytes


def test_large_partial_aggregates_are_merged_before_collect(spark, collected):
    with blocks.Blocks.of(spark.range(300), "id", ["id"]) as packed:
        total = packed.total(
            lambda block: {"sums": np.full(1 << 17, block["x"].sum())}, n_bytes=1 << 20
        )
    assert (total["sums"] == 44_850).all() and list(map(len, collected)) == [1]

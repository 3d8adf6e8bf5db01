"""Test range-partitioned running totals against window functions, using groups that span several partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, row_number

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_by_key,
    sql_settings,
)
from wardrisk.operators.ordered import (
    RANGE_ID_COLUMN,
    OrderedGroups,
    exact_quantiles,
    add_row_number,
)
from wardrisk.sources.tables import create_small_table


def ordered_window():
    return Window.partitionBy("group").orderBy("place")


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(
        np.array(["hot", "warm", None]), 2000, p=[0.7, 0.05, 0.25]
    ).tolist() + ["single"]
    records = zip(
        groups,
        rng.permutation(len(groups)).tolist(),
        rng.integers(0, 9, len(groups)).tolist(),
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        yield create_small_table(spark, records, "group string, place int, amount int")


def test_skewed_group_is_split_across_range_partitions(rows):
    partition_sizes_df = (
        OrderedGroups.of(rows, ["group"], ["place"])
        .stored.groupBy(RANGE_ID_COLUMN)
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 400


def test_running_totals_and_lead_match_window_functions(rows):
    actual_df = (
        OrderedGroups.of(rows, ["group"], ["place"])
        .accumulate("amount")
        .lead("amount")
        .rows
    )
    expected_df = rows.withColumns(
        {
            "running_amount": F.sum("amount").over(ordered_window()),
            "total_amount": F.sum("amount").over(Window.partitionBy("group")),
            "next_amount": lead("amount").over(ordered_window()),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_row_numbers(rows):
    expected_df = rows.withColumn("number", row_number().over(ordered_window()) - 1)
    assert_same_rows(add_row_number(rows, ["group"], ["place"], "number"), expected_df)


@pytest.mark.parametrize("value", ["place", "amount"])
def test_exact_quantiles(rows, value):
    quantiles = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    all_rows = rows.collect()
    for group, actual in collect_by_key(
        exact_quantiles(rows, ["group"], value, quantiles), "group", *quantiles
    ).items():
        values = [row[value] for row in all_rows if row.group == group]
        assert actual == pytest.approx(np.quantile(values, list(quantiles.values())))

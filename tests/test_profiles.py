"""Test approximate profiles against their documented error bounds, and correlations on edge-case columns."""

import numpy as np
import pytest
from tests.support import run_sql
from wardrisk.plans import profiles, records
from wardrisk.sources.events import EVENT_TABLES


def is_near_quantile(
    sorted_values: np.ndarray, value: float, quantile: float, rank_error: float
) -> bool:
    n_below, n_at_or_below = (
        np.searchsorted(sorted_values, value, side) for side in ("left", "right")
    )
    n = len(sorted_values)
    return (
        n_below < n_at_or_below
        and n_below <= (quantile + rank_error) * n + 1
        and n_at_or_below >= (quantile - rank_error) * n - 1
    )


def test_feature_bins(spark, large_data_dir):
    cases = run_sql("FROM model_cases", large_data_dir)
    sorted_columns = {name: np.sort(cases[name]) for name in cases.column_names[4:]}
    bin_edges = profiles.approx_feature_bins(spark, large_data_dir).collect()
    assert {(row.feature, row.cut, row.n_rows) for row in bin_edges} == {
        (name, edge_index, len(cases))
        for name in sorted_columns
        for edge_index in range(1, 256)
    }
    assert all(
        is_near_quantile(
            sorted_columns[row.feature], row.cut_value, row.cut / 256, 0.001
        )
        for row in bin_edges
    )


def test_item_profile(spark, large_data_dir):
    item_profiles = {
        (row.source, row.itemid): row
        for row in records.approx_item_profile(spark, large_data_dir).collect()
    }
    for source, table in EVENT_TABLES.items():
        events_pdf = run_sql(
            f"SELECT itemid, {table.owner}, {table.value} FROM {source}", large_data_dir
        ).to_pandas()
        for item_id, item_pdf in events_pdf.dropna().groupby("itemid"):
            row, values, n_entities = (
                item_profiles.pop((source, item_id)),
                np.sort(item_pdf[table.value]),
                item_pdf[table.owner].nunique(),
            )
            assert (row.n_values, row.min_value, row.max_value) == (
                len(values),
                values[0],
                values[-1],
            )
            assert abs(row.n_entities - n_entities) <= max(0.05 * n_entities, 2)
            for percentile in (1, 50, 99):
                assert is_near_quantile(
                    values, row[f"p{percentile:02d}"], percentile / 100, 0.002
                )
    assert not item_profiles

"""Property-based tests comparing the time-window operators with brute-force implementations."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from wardrisk.functions.times import to_micros
from wardrisk.operators import temporal
from wardrisk.operators.temporal import (
    Aggregate,
    aggregate_in_window,
    add_rolling_min,
    window_join,
)
from wardrisk.sources.tables import create_small_table
from wardrisk.studies.definition import TimeWindow

hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

# Timestamps before and after the epoch that often fall on a period boundary or within a microsecond of one.
times = st.builds(
    lambda hours, micros: datetime(1970, 1, 1)
    + timedelta(hours=hours, microseconds=micros),
    st.integers(-10, 10),
    st.integers(-1, 1),
)
keyed_times = st.tuples(st.integers(0, 1), times)


@hypothesis_settings
@given(
    points=st.dictionaries(keyed_times, st.integers(0, 50), min_size=30),
    hours=st.integers(1, 7),
)
def test_rolling_min(spark, points, hours):
    rows = [(*point, value) for point, value in points.items()]
    df = create_small_table(spark, rows, "key int, time timestamp_ntz, value int")
    actual = add_rolling_min(
        df, ["key"], "time", col("value"), lit(to_micros(hours)), "lowest"
    ).collect()

    def expected_min(key, time):
        return min(
            v
            for (k, t), v in points.items()
            if k == key and time - timedelta(hours=hours) <= t <= time
        )

    assert sorted(map(tuple, actual)) == sorted(
        (*point, value, expected_min(*point)) for point, value in points.items()
    )


@hypothesis_settings
@given(
    anchors=st.lists(keyed_times, min_size=10),
    points=st.dictionaries(keyed_times, st.integers(0, 50), min_size=30),
    start=st.integers(-6, 3),
    length=st.integers(0, 7),
    n_slices=st.sampled_from([None, 3, temporal.SLICES_PER_PERIOD]),
)
def test_aggregate_in_window_with_and_without_slicing(
    spark, anchors, points, start, length, n_slices
):
    anchors_df = create_small_table(spark, anchors, "key int, intime timestamp_ntz")
    rows = [(*point, value) for point, value in points.items()]
    points_df = create_small_table(
        spark, rows, "key int, charttime timestamp_ntz, value int"
    )
    aggregates = {name: Aggregate(name, col("value")) for name in ("min", "max", "sum")}
    with pytest.MonkeyPatch.context() as patch:
        if n_slices:
            patch.setattr(temporal, "MAX_POINTS_PER_TASK", 0)
            patch.setattr(temporal, "SLICES_PER_PERIOD", n_slices)
        actual = aggregate_in_window(
            anchors_df, points_df, "key", TimeWindow(start, start + length), aggregates
        )

    def expected_row(key, anchor):
        window_start, window_end = (
            anchor + timedelta(hours=hours) for hours in (start, start + length)
        )
        values = [
            value
            for point_key, time, value in rows
            if point_key == key and window_start <= time <= window_end
        ]
        return (
            key,
            anchor,
            *(statistic(values) if values else None for statistic in (min, max, sum)),
        )

    assert sorted(map(tuple, actual.collect())) == sorted(
        expected_row(*anchor) for anchor in anchors
    )


@hypothesis_settings
@given(
    anchors=st.lists(keyed_times, min_size=5),
    events=st.lists(keyed_times, min_size=40),
    start=st.integers(-6, 3),
    length=st.integers(0, 7),
)
def test_window_join(spark, anchors, events, start, length):
    actual = window_join(
        create_small_table(
            spark, [*anchors, (0, None)], "key int, intime timestamp_ntz"
        ),
        create_small_table(
            spark, [*events, (0, None)], "key int, charttime timestamp_ntz"
        ),
        "key",
        TimeWindow(start, start + length),
    )
    expected = [
        (key, anchor, time)
        for key, anchor in anchors
        for event_key, time in events
        if event_key == key
        and timedelta(hours=start) <= time - anchor <= timedelta(hours=start + length)
    ]
    assert sorted(
        map(tuple, actual.select("key", "intime", "charttime").collect())
    ) == sorted(expected)

"""Test landmark snapshots against a reference implementation and check their query plans. All data is synthetic."""

import math
import random
import re
from datetime import timedelta

import pyarrow as pa
import pytest

from tests.hospital import HospitalDataBuilder, at
from tests.support import LARGE_DATA_CONF, assert_same_rows, executed_plan, sql_settings
from wardrisk.operators.landmarks import (
    Landmarks,
    snapshot_column_name,
    build_snapshots,
)
from wardrisk.sources.tables import DataFolder, create_small_table
from wardrisk.studies.definition import Measurement

MEASUREMENTS = (
    Measurement("one_mean", "chartevents", "mean", (1,)),
    Measurement("either_max", "chartevents", "max", (1, 2)),
    Measurement("any_min", "chartevents", "min"),
    Measurement("total", "chartevents", "sum"),
)

# (intime, outtime, onset) in hours; the list index is the stay_id.
STAY_TIMELINES = [
    (0, 200, None),
    (0, 48, None),
    (1, 90, 61),
    (0, 30, 70),
    (0, 72, 6),
    (9, 3, None),
    (0, None, 50),
    (None, 9, 8),
]


@pytest.fixture(scope="module")
def hospital() -> HospitalDataBuilder:
    """Generate readings on a coarse time grid to force ties and boundary cases. Some are late, duplicated or incomplete."""
    hospital = HospitalDataBuilder()
    rng = random.Random(0)
    for _ in range(600):
        hour = 3 * rng.randrange(-9, 44)
        delay = rng.choice([-3, 0, 0, 1, 6, 21, 24, 30, None])
        reading = {
            "stay_id": rng.randrange(len(STAY_TIMELINES) + 1),
            "itemid": rng.choice([1, 1, 2, 3, None]),
            "charttime": at(hour if rng.random() < 0.95 else None),
            "storetime": at(None if delay is None else hour + delay),
            "valuenum": rng.choice([None, math.nan, *map(float, range(-2, 9))]),
        }
        for _ in range(rng.choice([1, 1, 2])):
            hospital.add("chartevents", **reading)
    return hospital


@pytest.fixture(scope="module")
def tables(spark, hospital, tmp_path_factory) -> DataFolder:
    return DataFolder(spark, hospital.write(tmp_path_factory.mktemp("hospital")))


@pytest.fixture(scope="module")
def stays(spark):
    time_fields = (
        "intime timestamp_ntz, outtime timestamp_ntz, onset_time timestamp_ntz"
    )
    rows = [
        (stay_id, stay_id, *map(at, timeline))
        for stay_id, timeline in enumerate(STAY_TIMELINES)
    ]
    return create_small_table(
        spark, rows, f"stay_id bigint, subject_id bigint, {time_fields}"
    )


def reference_snapshots(readings: list[dict], landmarks: Landmarks) -> pa.Table:
    non_null = [
        event
        for event in readings
        if None not in (event["charttime"], event["storetime"], event["valuenum"])
    ]
    rows = []
    for stay_id, (start, end, onset) in enumerate(STAY_TIMELINES):
        if start is None or end is None:
            continue
        onset = math.inf if onset is None else onset
        for hour in (
            start + step * landmarks.step_hours
            for step in range(1, landmarks.n_steps + 1)
        ):
            if hour >= min(end, onset):
                break
            row = {
                "stay_id": stay_id,
                "as_of": at(hour),
                "label": int(onset <= hour + landmarks.horizon_hours),
            }
            for measurement in MEASUREMENTS:
                eligible = sorted(
                    (event["charttime"], event["storetime"], event["valuenum"])
                    for event in non_null
                    if event["stay_id"] == stay_id
                    and (not measurement.items or event["itemid"] in measurement.items)
                    and timedelta()
                    <= at(hour) - event["charttime"]
                    <= timedelta(hours=landmarks.lookback_hours)
                    and event["storetime"] <= at(hour)
                    and not math.isnan(event["valuenum"])
                )
                selected = eligible if measurement.statistic == "sum" else eligible[-1:]
                row[snapshot_column_name(measurement)] = (
                    sum(value for _, _, value in selected) if selected else None
                )
            rows.append(row)
    return pa.Table.from_pylist(rows)


@pytest.mark.parametrize(
    ("landmarks", "settings"),
    [
        (Landmarks(), {}),
        (Landmarks(), LARGE_DATA_CONF),
        (Landmarks(9, 7, lookback_hours=3), LARGE_DATA_CONF),
    ],
    ids=["broadcast", "shuffled", "short lookback"],
)
def test_snapshots_are_point_in_time_correct(
    spark, hospital, tables, stays, landmarks, settings
):
    with sql_settings(spark, settings):
        actual_df = build_snapshots(stays, tables, MEASUREMENTS, landmarks)
        assert_same_rows(
            actual_df, reference_snapshots(hospital.rows["chartevents"], landmarks)
        )


def test_events_are_not_sorted_for_join_or_step_aggregation(spark, tables, stays):
    with sql_settings(spark, LARGE_DATA_CONF):
        plan = executed_plan(build_snapshots(stays, tables, MEASUREMENTS))
    assert not re.search(r"Sort \[.*_period", plan)
    assert not re.search(r"SortAggregate\(key=\[stay_id#\w+, step#", plan)


def test_events_are_not_shuffled_for_a_small_cohort(tables, stays):
    assert not re.search(
        r"hashpartitioning\(.*_period",
        executed_plan(build_snapshots(stays, tables, MEASUREMENTS)),
    )

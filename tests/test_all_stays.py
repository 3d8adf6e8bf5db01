"""Tests that results for a patient with many overlapping stays match a direct join of stays to readings."""

from dataclasses import replace

import numpy as np
import pytest

from tests.hospital import HospitalDataBuilder
from tests.support import assert_same_rows, collect_by_key
from wardrisk.operators import all_stays
from wardrisk.operators.measurements import add_measurements
from wardrisk.operators.outcome import find_onsets, label_stays
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import STATISTICS, Measurement, TimeWindow
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, LABEL


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> DataFolder:
    """Build one typical patient, and one with a stay every six hours and many readings on window boundaries."""
    hospital = HospitalDataBuilder()
    rng = np.random.default_rng(0)
    typical_patient = hospital.patient()
    skewed_patient = hospital.patient(start=None)
    hospital.labs(typical_patient, (1.0, 1), (1.4, 20))
    for start in range(0, 3_000, 6):
        hospital.stay(skewed_patient, start=start)
    readings = zip(
        rng.normal(1, 0.13, 150).round(1).tolist(),
        (6 * rng.integers(0, 500, 150)).tolist(),
    )
    hospital.labs(
        skewed_patient, *readings, (5.0, None), (None, 12), (float("nan"), 18)
    )
    return DataFolder(spark, hospital.write(tmp_path_factory.mktemp("crowded")))


def test_labels_match_direct_join_and_only_unskewed_stay_is_joined(tables, monkeypatch):
    stays = tables["icustays"]
    labs = tables["labevents"]
    joined_stay_counts = []

    def label_stays_spy(stays_df, *args):
        joined_stay_counts.append(stays_df.count())
        return label_stays(stays_df, *args)

    monkeypatch.setattr(all_stays, "label_stays", label_stays_spy)
    labelled = all_stays.label_any_stays(stays, labs, KIDNEY_INJURY)
    assert joined_stay_counts == [1]
    assert_same_rows(labelled, label_stays(stays, labs, KIDNEY_INJURY), tolerance=0)
    assert 50 < sum(collect_by_key(labelled, "stay_id", LABEL).values()) < 450


@pytest.mark.parametrize(
    "followup",
    [KIDNEY_INJURY.followup_window, TimeWindow(6, 66)],
    ids=["a week", "short"],
)
def test_onsets_match_direct_join(tables, followup):
    args = (
        tables["icustays"],
        tables["labevents"],
        replace(KIDNEY_INJURY, followup_window=followup),
    )
    actual = all_stays.find_any_onsets(*args).toArrow()
    assert len(actual) > 20
    assert_same_rows(
        actual, find_onsets(*args).select(actual.column_names), tolerance=0
    )


def test_all_statistics_match_direct_join(tables):
    measurements = [
        Measurement(f"lab_{statistic}", "labevents", statistic, (50912,))
        for statistic in STATISTICS
    ]
    stays = tables["icustays"]
    window = TimeWindow(-24, 96)
    actual = all_stays.measure_any_stays(
        stays, tables["labevents"], measurements, window
    )
    assert_same_rows(actual, add_measurements(stays, tables, measurements, window))

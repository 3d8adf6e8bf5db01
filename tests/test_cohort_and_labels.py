"""Tests for cohort selection and labelling against hand-computed results."""

import math

import pytest

from tests.hospital import HospitalDataBuilder, at
from tests.support import collect_by_key
from wardrisk.plans import injury, refresh, selection, study

SECOND = 1 / 3600

# Case name -> (builder arguments for a single-stay patient, expected verdict).
SELECTION_CASES = {
    "ordinary": ({}, "selected"),
    "exact old code": ({"codes": [(9, "5770")]}, "selected"),
    "longer old code": ({"codes": [(9, "57700")]}, "no_pancreatitis"),
    "old code in the new system": ({"codes": [(10, "5770")]}, "no_pancreatitis"),
    "lower case": ({"codes": [(10, "k859")]}, "selected"),
    "padded code": ({"codes": [(10, " K859")]}, "no_pancreatitis"),
    "kelvin sign for K": ({"codes": [(10, "K859")]}, "no_pancreatitis"),
    "no code or version": ({"codes": [(None, "K859"), (10, None)]}, "no_pancreatitis"),
    "repeated code": ({"codes": [(10, "K859")] * 3}, "selected"),
    "kidney disease": ({"codes": [(10, "K859"), (9, "5853")]}, "kidney_disease"),
    "seventeen": ({"age": 17}, "not_adult"),
    "seventeen last year": ({"age": 17, "anchor_year": 2149}, "selected"),
    "no age": ({"age": None}, "not_adult"),
    "absurd anchor year": ({"anchor_year": -(2**31)}, "not_adult"),
    "a second short": ({"end": 24 - SECOND}, "short_stay"),
    "exactly a day": ({"end": 24}, "selected"),
    "no end": ({"end": None}, "short_stay"),
    "ends before it starts": ({"end": -48}, "short_stay"),
}

# Case name -> (creatinine readings as (value, hour), expected baseline, expected label).
LABEL_CASES = {
    "no readings": ([], None, 0),
    "baseline window ends": ([(0.4, -169), (0.7, -168), (0.9, 24), (0.5, 25)], 0.7, 0),
    "invalid readings": (
        [(None, 1), (0.0, 2), (-1.0, 3), (math.nan, 4), (9.0, None)],
        None,
        0,
    ),
    "rise in 48 hours": ([(1.0, 1), (1.3, 49)], 1.0, 1),
    "rise a second too slow": ([(1.0, 1), (1.3, 49 + SECOND)], 1.0, 0),
    "rise from before the stay": ([(1.0, -1), (1.4, 1)], 1.0, 0),
    "same time": ([(1.4, 30), (1.0, 30)], None, 1),
    "ratio on day seven": ([(1.0, 0), (1.5, 168)], 1.0, 1),
    "ratio too late": ([(1.0, 0), (1.5, 168 + SECOND)], 1.0, 0),
    "falling on day one": ([(1.5, 1), (1.0, 20)], 1.0, 1),
    "difference short in binary": ([(0.9, 1), (1.2, 10)], 0.9, 0),
    "ratio short in binary": ([(0.8, 1), (1.2, 100)], 0.8, 0),
}


def test_selection_rules(spark, tmp_path):
    hospital = HospitalDataBuilder()
    stays = {
        case: hospital.patient(**kwargs)
        for case, (kwargs, _) in SELECTION_CASES.items()
    }
    data_dir = hospital.write(tmp_path)

    verdicts = collect_by_key(
        selection.stay_eligibility(spark, data_dir), "stay_id", "verdict"
    )
    assert {case: verdicts[stay] for case, stay in stays.items()} == {
        case: verdict for case, (_, verdict) in SELECTION_CASES.items()
    }
    cohort = collect_by_key(
        study.build_cohort(spark, data_dir), "stay_id", "subject_id"
    )
    assert set(cohort) == {
        stay for stay, verdict in verdicts.items() if verdict == "selected"
    }


def test_selects_first_eligible_stay_and_excludes_later_kidney_disease(spark, tmp_path):
    hospital = HospitalDataBuilder()
    short_first = hospital.patient(end=10)
    second, tied, third = (
        hospital.stay(short_first, start, start + 48) for start in (100, 100, 200)
    )
    diagnosed_later = hospital.patient()
    later_admission = hospital.stay(diagnosed_later, 5000, 5100, codes=[(10, "N183")])
    orphan = hospital.stay(999)
    data_dir = hospital.write(tmp_path)

    assert collect_by_key(
        selection.stay_eligibility(spark, data_dir), "stay_id", "verdict"
    ) == {
        short_first: "short_stay",
        second: "selected",
        tied: "later_stay",
        third: "later_stay",
        diagnosed_later: "kidney_disease",
        later_admission: "no_pancreatitis",
        orphan: "unknown_patient",
    }
    attrition = collect_by_key(
        selection.cohort_attrition(spark, data_dir),
        "step",
        "n_stays",
        "n_patients",
        "n_removed",
    )
    assert attrition == dict(
        enumerate(
            [
                (7, 3, 0),
                (6, 3, 1),
                (5, 2, 1),
                (4, 1, 1),
                (4, 1, 0),
                (3, 1, 1),
                (1, 1, 2),
            ]
        )
    )


@pytest.mark.parametrize(
    "job",
    [study.label_outcome, injury.label_all_stays, refresh.refresh_labels_late_labs],
)
def test_labelling_rules(spark, tmp_path, job):
    hospital = HospitalDataBuilder()
    stays = {case: hospital.patient() for case in LABEL_CASES}
    for case, (readings, _, _) in LABEL_CASES.items():
        hospital.labs(stays[case], *readings)

    actual = collect_by_key(
        job(spark, hospital.write(tmp_path)), "stay_id", "baseline_scr", "aki_outcome"
    )
    assert {case: actual[stay] for case, stay in stays.items()} == {
        case: spec[1:] for case, spec in LABEL_CASES.items()
    }


def test_onset_reports_first_triggered_rules(spark, tmp_path):
    hospital = HospitalDataBuilder()
    by_rise, by_ratio, by_both, healthy = (hospital.patient() for _ in range(4))
    hospital.labs(by_rise, (1.0, 1), (1.4, 10.5), (2.0, 60), (2.0, 70))
    hospital.labs(by_ratio, (1.0, -5), (1.6, 0))
    hospital.labs(by_both, (1.0, 1), (1.1, 30), (1.6, 30))
    hospital.labs(healthy, (1.0, 1))

    onsets = injury.injury_onset(spark, hospital.write(tmp_path))
    assert collect_by_key(
        onsets, "stay_id", "hours_to_onset", "onset_rule", "peak_scr", "peak_time"
    ) == {
        by_rise: (10.5, "rise", 2.0, at(60)),
        by_ratio: (0.0, "ratio", 1.6, at(0)),
        by_both: (30.0, "both", 1.6, at(30)),
    }

"""Test reports on a small synthetic set of patients and scores against hand-calculated results."""

import math

import pytest

from tests.hospital import HospitalDataBuilder, at
from tests.support import collect_by_key
from wardrisk.plans import features, injury, records, score_log, selection

HEART_RATE = 220045
MILD, SEVERE, WELL, DOUBLED, UNMEASURED = range(1, 6)

# Stays 1 to 3 are positive and 4 to 6 negative, except that "rival" logged the wrong label for stay 6.
SCORES = {
    "ward_glm": [(1, 0.9), (1, 0.6), (1, 0.3), (0, 0.6), (0, 0.1), (0, 0.15)],
    "rival": [(1, 1.0), (1, 0.9), (1, 0.7), (0, 0.2), (0, 0.0), (1, 0.25)],
    "pilot": [(1, 0.5), (1, 0.5)],
    "broken": [(1, None)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    builder = HospitalDataBuilder()
    builder.patient(age=59, codes=[(10, "K859"), (10, "E119")])
    builder.patient(age=60, codes=[(10, "K859"), (9, "25000"), (10, "i509")])
    for age in (61, 69, 70):
        builder.patient(age=age)
    builder.stay(WELL, start=1000, end=1100, codes=[(10, "I500")])
    builder.labs(MILD, (1.0, 0), (1.375, 48), (1.375, 49))
    builder.labs(SEVERE, (1.0, -100), (3.0, 100))
    builder.labs(WELL, (1.0, 1), (1.25, 20), (9.0, 169), (0.5, 999))
    builder.labs(DOUBLED, (0.5, -1), (1.0, 30))
    for stay_id in (MILD, MILD, SEVERE, WELL, DOUBLED):
        builder.chart(stay_id, HEART_RATE, (80, 24))
    builder.chart(UNMEASURED, HEART_RATE, (None, 1), (80, 25))

    for model, scores in SCORES.items():
        for stay_id, (label, probability) in enumerate(scores, 1):
            score_fields = {
                "probability": probability,
                "prediction": probability and int(probability > 0.5),
            }
            builder.add(
                "risk_scores", model=model, stay_id=stay_id, label=label, **score_fields
            )
    for stay_id, gender in enumerate("FFMFMM", 1):
        builder.add(
            "feature_extract",
            subject_id=stay_id,
            hadm_id=stay_id,
            stay_id=stay_id,
            aki_outcome=0,
            gender=gender,
        )
    return builder.write(tmp_path_factory.mktemp("by_hand"))


def test_injury_evidence(spark, folder):
    evidence_df = (
        injury.injury_evidence(spark, folder)
        .drop("labevent_id", "valuenum")
        .orderBy("stay_id", "charttime")
    )
    assert evidence_df.collect() == [
        (MILD, at(0), 1.0, 1.0, False, False),
        (MILD, at(48), 1.0, 1.0, True, False),
        (MILD, at(49), 1.0, 1.375, False, False),
        (SEVERE, at(100), 1.0, 3.0, False, True),
        (WELL, at(1), 1.0, 1.0, False, False),
        (WELL, at(20), 1.0, 1.0, False, False),
        (DOUBLED, at(30), 0.5, 1.0, False, True),
    ]


def test_injury_stages(spark, folder):
    expected = {MILD: 1, SEVERE: 3, WELL: 0, DOUBLED: 2, UNMEASURED: 0}
    assert (
        collect_by_key(injury.injury_stages(spark, folder), "stay_id", "stage")
        == expected
    )


def test_label_rule_sweep(spark, folder):
    counts = {
        row[:4]: row[4:] for row in injury.label_rule_sweep(spark, folder).collect()
    }
    assert counts[0.3, 48, 1.5, 7] == (5, 3, 0, 0)
    assert counts[0.2, 24, 1.5, 7] == (5, 3, 1, 1)
    assert counts[0.3, 48, 2.0, 2] == (5, 2, 0, 1)
    assert counts[0.5, 72, 3.0, 2] == (5, 0, 0, 3)


def test_cohorts_by_condition(spark, folder):
    assert sorted(selection.cohorts_by_condition(spark, folder).collect()) == [
        ("congestive_heart_failure", SEVERE, SEVERE, 60, 1.0, 1),
        ("congestive_heart_failure", WELL, 6, 61, 0.5, 0),
        ("diabetes", MILD, MILD, 59, 1.0, 1),
        ("diabetes", SEVERE, SEVERE, 60, 1.0, 1),
    ]


def test_incidence_by_group(spark, folder):
    incidence = {
        row[:2]: row[2:]
        for row in selection.incidence_by_group(spark, folder).collect()
    }
    assert (
        incidence["all", "all"]
        == incidence["insurance", None]
        == incidence["year", "2150"]
        == (5, 3, 0.6)
    )
    assert [incidence["age_decade", age] for age in ("50", "60", "70")] == [
        (1, 1, 1),
        (3, 2, 2 / 3),
        (1, 0, 0),
    ]


def test_item_coverage(spark, folder):
    assert sorted(features.first_day_item_coverage(spark, folder).collect()) == [
        ("chartevents", HEART_RATE, 5, 4, 0.2, True),
        ("labevents", 50912, 3, 2, 0.6, False),
    ]


def test_cohort_event_export_overwrites_previous_export(spark, folder, tmp_path):
    records.export_cohort_events(spark, folder, str(tmp_path))
    manifest = {
        row[:2]: row[2:]
        for row in records.export_cohort_events(spark, folder, str(tmp_path)).collect()
    }
    assert manifest[SEVERE, "labevents"] == (2, 2, 1, at(-100), at(100))
    assert manifest[WELL, "labevents"] == (2, 2, 1, at(1), at(20))
    assert manifest[UNMEASURED, "chartevents"] == (1, 0, 1, at(1), at(1))
    assert (
        spark.read.parquet(
            f"{tmp_path}/cohort_events/labevents", recursiveFileLookup=True
        ).count()
        == 9
    )


def test_auc_confidence_interval(spark, folder):
    """For ward_glm, the DeLong placement values are 1, 5/6 and 2/3 for positives, and 1/2, 1 and 1 for negatives."""
    intervals = collect_by_key(
        score_log.auc_intervals(spark, folder),
        "model",
        "auc",
        "std_error",
        "auc_low",
        "auc_high",
    )
    std_error = math.sqrt(1 / 36 / 3 + 1 / 12 / 3)
    assert intervals == {
        "ward_glm": pytest.approx((5 / 6, std_error, 5 / 6 - 1.96 * std_error, 1)),
        "rival": (1, 0, 1, 1),
    }


def test_paired_auc_differences_include_all_models_and_count_label_conflicts(
    spark, folder
):
    """Excluding stay 6, rival's placement values are higher by 0, 1/4, 1/2 (positives) and 1/2, 0 (negatives)."""
    columns = (
        "n_stays",
        "n_conflicts",
        "auc",
        "champion_auc",
        "difference",
        "std_error",
        "significant",
    )
    assert collect_by_key(
        score_log.paired_auc_differences(spark, folder), "model", *columns
    ) == {
        "rival": pytest.approx(
            (5, 1, 1, 0.75, 0.25, math.sqrt(1 / 16 / 3 + 1 / 8 / 2), False)
        ),
        "ward_glm": pytest.approx((6, 0, 5 / 6, 5 / 6, 0, 0, False)),
        "pilot": (2, 0, None, None, None, None, None),
        "broken": (0, 0, None, None, None, None, None),
    }


def test_subgroup_metrics(spark, folder):
    metrics = {
        row[:3]: row[3:] for row in score_log.subgroup_metrics(spark, folder).collect()
    }
    assert metrics["ward_glm", "gender", "F"] == (3, 2, 1, 0, 0.75)
    assert metrics["ward_glm", "gender", "M"] == (3, 1, 0, 1, 1)
    assert metrics["pilot", "race", None] == (2, 2, 0, 0, None)


def test_calibration_bins(spark, folder):
    bins = {
        row[:2]: row[2:] for row in score_log.calibration_bins(spark, folder).collect()
    }
    assert bins["ward_glm", 6] == pytest.approx((2, 0.6, 0.5, (0.16 + 0.36) / 2))
    assert bins["ward_glm", 1] == pytest.approx((2, 0.125, 0, (0.01 + 0.0225) / 2))
    assert bins["rival", 9] == pytest.approx((2, 0.95, 1, 0.005))

"""Test measurement and comorbidity features against hand-computed expected values."""

import math

from tests.hospital import HospitalDataBuilder
from tests.support import collect_by_key
from wardrisk.plans import features, study

HEART_RATE = 220045


def test_build_features_aggregates_measurements_and_flags_comorbidities(
    spark, tmp_path
):
    hospital = HospitalDataBuilder()
    measured = hospital.patient(
        end=24,
        codes=[(10, "K859"), (10, "k703"), (None, "K721"), (9, "042"), (10, "ı21")],
    )
    unmeasured = hospital.patient()
    hospital.patient(admission_known=False)
    hospital.chart(
        measured,
        HEART_RATE,
        (80.0, 0),
        (110.0, 24),
        (110.0, 24),
        (math.nan, 3),
        (200.0, 25),
        (1.0, None),
    )
    hospital.labs(measured, (110.0, 2), item=50931)
    hospital.labs(measured, (140.0, 3), (math.nan, 4), item=50809)
    hospital.labs(measured, (-12.0, 2), (16.0, 3), item=50868)
    hospital.labs(measured, (3.0, 2), item=227427)
    hospital.outputs(measured, (100.0, 1), (250.0, 2), (None, 3))

    features_df = study.build_features(spark, hospital.write(tmp_path))
    assert len(features_df.columns) == 52
    value_cols = [
        "heart_rate_mean",
        "sbp_mean",
        "glucose_max",
        "aniongap_min",
        "creatinine_max",
        "urineoutput_24hr",
    ]
    expected = {
        measured: (100.0, None, 140.0, -12.0, None, 350.0),
        unmeasured: (None,) * 6,
    }
    assert collect_by_key(features_df, "stay_id", *value_cols) == expected
    flag_cols = [
        "mild_liver_disease",
        "severe_liver_disease",
        "aids",
        "myocardial_infarct",
    ]
    assert collect_by_key(features_df, "stay_id", *flag_cols) == {
        measured: (1, 1, 1, 0),
        unmeasured: (0, 0, 0, 0),
    }


def test_reading_on_day_boundary_counts_in_both_days(spark, tmp_path):
    hospital = HospitalDataBuilder()
    hospital.outputs(
        hospital.patient(), (1.0, -1), (10.0, 0), (100.0, 24), (1000.0, 168), (5.0, 169)
    )

    daily_df = features.daily_features(spark, hospital.write(tmp_path))
    assert collect_by_key(daily_df, "stay_day", "value", "n_values") == {
        0: (110.0, 2),
        1: (100.0, 1),
        6: (1000.0, 1),
    }


def test_features_exclude_readings_at_or_after_onset(spark, tmp_path):
    hospital = HospitalDataBuilder()
    onset_at_12h, onset_at_intime, no_onset = (hospital.patient() for _ in range(3))
    hospital.labs(onset_at_12h, (1.0, 1), (2.0, 12))
    hospital.labs(onset_at_intime, (1.0, -1), (2.0, 0))
    for stay in (onset_at_12h, onset_at_intime, no_onset):
        hospital.chart(stay, HEART_RATE, (60.0, 0), (120.0, 12))

    features_df = features.features_before_onset(spark, hospital.write(tmp_path))
    assert collect_by_key(
        features_df, "stay_id", "aki_outcome", "heart_rate_mean", "creatinine_max"
    ) == {
        onset_at_12h: (1, 60.0, 1.0),
        onset_at_intime: (1, None, None),
        no_onset: (0, 90.0, None),
    }


def test_diagnosis_counts_only_for_stays_starting_at_or_after_discharge(
    spark, tmp_path
):
    hospital = HospitalDataBuilder()
    first_stay = hospital.patient(codes=[(10, "E119"), (10, "E119")], discharged=100)
    before_discharge = hospital.stay(first_stay, start=99, codes=[], discharged=99)
    at_discharge = hospital.stay(
        first_stay, start=100, codes=[(10, "F001")], discharged=None
    )
    after_discharge = hospital.stay(
        first_stay, start=900, codes=[(10, None)], discharged=800
    )
    null_start = hospital.stay(first_stay, start=None, codes=[])

    flags_df = features.comorbidities_at_stay(spark, hospital.write(tmp_path))
    assert collect_by_key(
        flags_df, "stay_id", "n_prior_admissions", "diabetes", "dementia"
    ) == {
        first_stay: (0, 0, 0),
        before_discharge: (0, 0, 0),
        at_discharge: (1, 1, 0),
        after_discharge: (2, 1, 0),
        null_start: (0, 0, 0),
    }

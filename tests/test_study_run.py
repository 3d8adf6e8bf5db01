"""Tests for study definitions, persisted stages, resumed runs and incremental refresh."""

import json
from dataclasses import replace

import pytest

from tests.hospital import HospitalDataBuilder
from tests.support import assert_same_rows, collect_by_key
from wardrisk.operators.refresh import merge_late_labs, merge_new_admissions
from wardrisk.plans import refresh, study
from wardrisk.plans.stages import StudyRun
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import KeyedTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import Measurement, Study, TimeWindow
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, STUDY

AFTER_CUTOFF = 5 * 365 * 24


def test_study_definition_round_trips_through_json():
    assert Study.from_json(STUDY.to_json()) == STUDY


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"min_aeg": 18}, "min_aeg"),
        ({"outcome": {}}, "baseline_window"),
        ({"feature_window": {"start_hours": 2, "end_hours": 1}}, "cannot end"),
        ({"comorbidities": [{"name": "gender", "rules": ["E11"]}]}, "twice: gender"),
        ({"comorbidities": [{"name": "aids", "rules": [42]}]}, "non-empty text"),
        (
            {"measurements": [{"name": "x", "source": "notes", "statistic": "max"}]},
            "notes",
        ),
        (
            {
                "measurements": [
                    {"name": "x", "source": "labevents", "statistic": "mode"}
                ]
            },
            "mode",
        ),
    ],
)
def test_invalid_definition_raises_descriptive_error(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        Study.from_json(json.dumps(json.loads(STUDY.to_json()) | change))


def test_runs_custom_study_definition(spark, tmp_path):
    hospital = HospitalDataBuilder()
    child = hospital.patient(age=9, end=3)
    hospital.labs(child, (1.0, 0), (1.15, 2))
    hospital.chart(child, 1, (5.0, -1), (7.0, 2), (9.0, 3))
    custom_study = replace(
        STUDY,
        name="children",
        min_age=0,
        min_stay_hours=2.5,
        outcome=replace(KIDNEY_INJURY, label="small_rise", min_rise=0.1),
        feature_window=TimeWindow(-1, 2.5),
        measurements=(Measurement("item 1 (sum)", "chartevents", "sum", (1,)),),
        comorbidities=(),
    )
    (tmp_path / "own.json").write_text(custom_study.to_json())

    result_df = study.run_configured_study(
        spark, hospital.write(tmp_path), study_file=str(tmp_path / "own.json")
    )
    assert collect_by_key(result_df, "stay_id", "small_rise", "item 1 (sum)") == {
        child: (1, 12.0)
    }


def test_stages_are_reused_only_when_complete_and_up_to_date(spark, tmp_path):
    hospital = HospitalDataBuilder()
    hospital.labs(hospital.patient(), (1.0, 0), (2.0, 5))
    data_dir = hospital.write(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def run_stages(definition: Study = STUDY) -> list[tuple]:
        stages = collect_by_key(
            StudyRun(spark, data_dir, output_dir, definition).summary(),
            "stage",
            "n_rows",
            "reused",
        )
        return [stages[name] for name in ("cohort", "labels", "features")]

    interrupted_run = StudyRun(spark, data_dir, output_dir)
    interrupted_run.labels().write.parquet(
        (interrupted_run.stored("features").folder / "v000000001").path
    )
    assert run_stages() == [(1, True), (1, True), (1, False)]
    assert run_stages() == [(1, True), (1, True), (1, True)]
    assert len(spark.table("pancreatitis_features").columns) == 52

    assert interrupted_run.drop("labels") and not interrupted_run.drop("labels")
    assert run_stages() == [(1, True), (1, False), (1, False)]

    hospital.patient()
    hospital.write(tmp_path / "data")
    assert run_stages() == [(2, False), (2, False), (2, False)]
    assert run_stages(replace(STUDY, min_age=60)) == [
        (0, False),
        (0, False),
        (0, False),
    ]


def test_end_to_end_study_writes_exports_and_resumes(spark, tiny_data_dir, tmp_path):
    leaderboard = study.run_study(spark, tiny_data_dir, str(tmp_path))
    output = Location(spark, str(tmp_path))
    exports = ("features_csv", "processed_csv", "leaderboard_csv")
    features, processed, exported_leaderboard = (
        CsvExport(output / name).read() for name in exports
    )

    rows = leaderboard.orderBy("rank").collect()
    assert [row.model for row in exported_leaderboard.collect()] == [
        row.model for row in rows
    ] and len(rows) == 10
    assert (
        {row.n_train + row.n_test for row in rows}
        == {features.count()}
        == {processed.dropna().count()}
    )
    assert {row.n_features for row in rows} == {len(processed.columns) - 4}

    assert_same_rows(
        study.run_study(spark, tiny_data_dir, str(tmp_path)), leaderboard, tolerance=0
    )
    for stage in ("cohort", "labels", "features", "processed", "leaderboard"):
        assert len((output / stage).names()) == 1


def test_new_admissions_insert_update_and_delete_cohort_rows(spark, tmp_path):
    hospital = HospitalDataBuilder()
    unchanged, updated, deleted = (hospital.patient(start=50, end=90) for _ in range(3))
    inserted = hospital.patient(discharged=AFTER_CUTOFF)
    earlier_stay = hospital.stay(updated, discharged=None)
    hospital.stay(deleted, codes=[(10, "N184")], admission_known=False)
    tables = DataFolder(spark, hospital.write(tmp_path / "data"))

    changes = refresh.refresh_cohort(spark, str(tmp_path / "data"), str(tmp_path))
    assert collect_by_key(changes, "subject_id", "stay_id", "change") == {
        unchanged: (unchanged, "unchanged"),
        updated: (earlier_stay, "updated"),
        deleted: (None, "deleted"),
        inserted: (inserted, "inserted"),
    }
    cohort_table = KeyedTable(
        Location(spark, str(tmp_path / "refreshed_cohort")), ["subject_id"]
    )
    merge_new_admissions(
        cohort_table, tables, tables["icustays"], tables["diagnoses_icd"], STUDY
    )
    assert_same_rows(
        cohort_table.read(), study.build_cohort(spark, str(tmp_path / "data"))
    )


def test_late_arriving_lower_baseline_flips_label_to_positive(spark, tmp_path):
    hospital = HospitalDataBuilder()
    relabeled = hospital.patient()
    unchanged = hospital.patient()
    hospital.labs(relabeled, (1.5, 5))
    hospital.labs(relabeled, (1.0, -5), delay=None)
    hospital.labs(unchanged, (1.0, 5), delay=24)
    hospital.labs(unchanged, (1.1, 6), delay=25)
    labs = DataFolder(spark, hospital.write(tmp_path / "data"))["labevents"]

    changes = refresh.refresh_labels_late_labs(
        spark, str(tmp_path / "data"), str(tmp_path)
    )
    assert collect_by_key(changes, "subject_id", *changes.columns[2:]) == {
        relabeled: (1.5, 1.0, 0, 1, True),
        unchanged: (1.0, 1.0, 0, 0, False),
    }
    labels_table = KeyedTable(
        Location(spark, str(tmp_path / "refreshed_labels")), ["subject_id"]
    )
    merge_late_labs(labels_table, labs, labs, KIDNEY_INJURY)
    assert_same_rows(
        labels_table.read(), study.label_outcome(spark, str(tmp_path / "data"))
    )

"""Streaming jobs match the batch results for any arrival order, across restarts, and when a micro-batch is replayed."""

import math
import re
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.hospital import HospitalDataBuilder, at
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_by_key,
    executed_plan,
    run_sql,
    list_scratch_dirs,
    sql_settings,
)
from wardrisk.plans.risk import logistic_risk, train_model
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import KeyedTable
from wardrisk.sources.tables import DataFolder
from wardrisk.streaming import backfill, backfill_sql
from wardrisk.streaming.streams import (
    InjuryAlerts,
    LabIngest,
    MonthlyModelMetrics,
    RiskScoring,
    RunningMeasurements,
)
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, STUDY, VITALS


class FileStreamHarness:
    """Writes selected table rows to a file stream source and runs a job until all available input is processed."""

    def __init__(self, tables: DataFolder, name: str, source_dir: Path) -> None:
        self.rows = pq.read_table(tables.location(name).path)
        self.folder = source_dir
        source_dir.mkdir()
        self.stream = backfill.read_parquet_stream(
            Location(tables.spark, str(source_dir)), tables[name].schema
        )

    def deliver(self, indices) -> None:
        pq.write_table(
            self.rows.take(indices),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def shuffled_halves(self) -> list[np.ndarray]:
        return np.array_split(np.random.default_rng(0).permutation(len(self.rows)), 2)

    def catch_up(self, job) -> None:
        job.start(self.stream).awaitTermination()


@pytest.fixture
def tables(spark, tiny_data_dir) -> DataFolder:
    return DataFolder(spark, tiny_data_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "job"))


@pytest.mark.parametrize(
    ("source", "make_job", "sql"),
    [
        (
            "labevents",
            lambda folder, stays: InjuryAlerts(folder, stays, KIDNEY_INJURY),
            backfill_sql.INJURY_ALERTS_SQL,
        ),
        (
            "chartevents",
            lambda folder, stays: RunningMeasurements(
                folder, stays, VITALS, STUDY.feature_window
            ),
            backfill_sql.RUNNING_VITALS_SQL,
        ),
        (
            "risk_scores",
            lambda folder, stays: MonthlyModelMetrics(folder),
            backfill_sql.MONTHLY_METRICS_SQL,
        ),
    ],
    ids=["alerts", "vitals", "metrics"],
)
def test_replay_after_crash_between_merge_and_commit_is_idempotent(
    tables, tiny_data_dir, folder, tmp_path, monkeypatch, source, make_job, sql
):
    harness = FileStreamHarness(tables, source, tmp_path / "feed")
    job = make_job(folder, tables["icustays"])
    first_half, second_half = harness.shuffled_halves()
    harness.deliver(first_half)
    harness.catch_up(job)

    def merge_then_crash(table, upserts, merge=KeyedTable.merge):
        merge(table, upserts)
        raise OSError("power cut")

    harness.deliver(second_half)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "merge", merge_then_crash)
        harness.catch_up(job)
    harness.catch_up(make_job(folder, tables["icustays"]))

    expected = run_sql(sql, tiny_data_dir)
    assert_same_rows(
        job.read().withColumnRenamed("peak", "peak_scr").select(expected.column_names),
        expected,
    )


def test_lab_ingest_deduplicates_across_restarts(
    tables, tiny_data_dir, folder, tmp_path
):
    harness = FileStreamHarness(tables, "labevents", tmp_path / "feed")
    first_half, second_half = harness.shuffled_halves()
    for indices in (first_half, second_half, first_half):
        harness.deliver(indices)
        harness.catch_up(LabIngest(folder))

    assert_same_rows(
        LabIngest(folder).summary(),
        run_sql(backfill_sql.INGESTED_LABS_SQL, tiny_data_dir),
    )
    routes = collect_by_key(
        LabIngest(folder).read().select("status", "destination").distinct(),
        "status",
        "destination",
    )
    assert routes.pop("accepted") == "accepted" and set(routes.values()) == {
        "quarantine"
    }


def test_late_arriving_lower_baseline_moves_alert_onset_earlier(
    spark, folder, tmp_path
):
    hospital = HospitalDataBuilder()
    stay = hospital.patient()
    hospital.labs(stay, (1.5, 5), (1.9, 40), (1.0, -100), (9.0, 500))
    tables = DataFolder(spark, hospital.write(tmp_path / "data"))
    harness = FileStreamHarness(tables, "labevents", tmp_path / "feed")
    job = InjuryAlerts(folder, tables["icustays"], KIDNEY_INJURY)

    alert_history = []
    for index in range(4):
        harness.deliver([index])
        harness.catch_up(job)
        alert_history.append(
            collect_by_key(job.read(), "stay_id", "onset_time", "baseline_scr").get(
                stay
            )
        )
    assert alert_history == [None, (at(40), 1.5), (at(5), 1.0), (at(5), 1.0)]


def test_running_means_handle_invalid_readings_and_empty_batch(spark, folder, tmp_path):
    # Synthetic readings; 220045 is the heart rate item ID.
    hospital = HospitalDataBuilder()
    stay = hospital.patient()
    undated_stay = hospital.patient(start=None)
    unknown_stay = 99
    for stay_id in (stay, undated_stay, unknown_stay, None):
        hospital.chart(
            stay_id,
            220045,
            (80.0, 0),
            (110.0, 24),
            (110.0, 24),
            (9.0, -1),
            (9.0, 25),
            (9.0, None),
        )
        hospital.chart(stay_id, 220045, (None, 3), (math.nan, 3))
        hospital.chart(
            stay_id, None, *((float(minute), minute / 60) for minute in range(500))
        )
    tables = DataFolder(spark, hospital.write(tmp_path / "data"))
    harness = FileStreamHarness(tables, "chartevents", tmp_path / "feed")
    job = RunningMeasurements(folder, tables["icustays"], VITALS, STUDY.feature_window)

    with sql_settings(spark, LARGE_DATA_CONF):
        for indices in (np.arange(len(harness.rows)), np.arange(0), [0]):
            harness.deliver(indices)
            harness.catch_up(job)
    assert collect_by_key(
        job.read(), "stay_id", "n_values", "heart_rate_mean", "sbp_mean"
    ) == {stay: (4, 95.0, None)}


def test_large_batch_shuffles_with_shared_columns_first_and_avoids_sort(
    tables, folder, tmp_path, monkeypatch
):
    harness = FileStreamHarness(tables, "chartevents", tmp_path / "feed")
    plans = []
    monkeypatch.setattr(
        KeyedTable, "merge", lambda table, upserts: plans.append(executed_plan(upserts))
    )
    harness.deliver(np.arange(len(harness.rows)))
    with sql_settings(tables.spark, LARGE_DATA_CONF):
        harness.catch_up(
            RunningMeasurements(
                folder, tables["icustays"], VITALS, STUDY.feature_window
            )
        )

    (plan,) = plans
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project \[stay_id#\w+, charttime#", plan
    )
    assert not re.search(r"Sort \[.*_period", plan)


def test_scoring_resumes_without_dropping_or_duplicating_cases(
    tables, folder, tmp_path
):
    harness = FileStreamHarness(tables, "holdout_cases", tmp_path / "feed")
    model = train_model(tables["model_cases"], "study_gbm")
    for indices in harness.shuffled_halves():
        harness.deliver(indices)
        harness.catch_up(RiskScoring(folder, model))
    expected = model.transform(tables["holdout_cases"]).select(
        "stay_id", "probability", "prediction"
    )
    assert_same_rows(RiskScoring(folder, model).read(), expected)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, tiny_data_dir, tmp_path
):
    backfill.stream_risk_scoring(spark, tiny_data_dir, str(tmp_path))
    scores = backfill.stream_risk_scoring(spark, tiny_data_dir, str(tmp_path))
    assert_same_rows(scores, logistic_risk(spark, tiny_data_dir).drop("label"))
    assert (
        len(list((tmp_path / "risk_scoring" / "checkpoint" / "commits").glob("[0-9]*")))
        == backfill.MIN_BATCHES
    )


@pytest.mark.parametrize(
    ("suffix", "n_files"),
    [("parquet", 1), ("parquet", 2), ("parquet", 3), ("csv", 1), ("csv", 3)],
)
def test_new_source_files_are_processed_on_next_run(
    spark, tiny_data_dir, tmp_path, suffix, n_files
):
    rows = pq.read_table(f"{tiny_data_dir}/risk_scores.parquet")
    table_dir = tmp_path / f"risk_scores.{suffix}"
    table_dir.mkdir()
    write = {"parquet": pq.write_table, "csv": pyarrow.csv.write_csv}[suffix]
    for half in np.array_split(np.arange(len(rows)), 2):
        for indices in np.array_split(half, n_files):
            write(rows.take(indices), table_dir / f"{indices[0]}.{suffix}")
        metrics = backfill.stream_model_metrics(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_same_rows(metrics, run_sql(backfill_sql.MONTHLY_METRICS_SQL, tiny_data_dir))
    assert (tmp_path / "output" / "model_metrics" / "feed").exists() == (
        n_files < backfill.MIN_BATCHES
    )


def test_alerts_store_each_reading_once_and_prune_reads_by_time(
    spark, folder, tmp_path
):
    hospital = HospitalDataBuilder()
    skewed_patient = hospital.patient()
    later_patient = hospital.patient(start=20_000)
    for start in range(299):
        hospital.stay(skewed_patient, start=start / 10)
    hospital.labs(
        skewed_patient, *((1 + hour / 1000, 30 + hour / 10) for hour in range(1000))
    )
    hospital.labs(later_patient, (1.0, 20_001), (2.0, 20_002))
    tables = DataFolder(spark, hospital.write(tmp_path / "data"))
    harness = FileStreamHarness(tables, "labevents", tmp_path / "feed")
    job = InjuryAlerts(folder, tables["icustays"], KIDNEY_INJURY)
    initial_scratch_dirs = list_scratch_dirs(spark)

    harness.deliver(np.arange(1000))
    harness.catch_up(job)
    assert spark.read.parquet((folder / "readings").path).count() == 1000
    for path in Path((folder / "readings").path).rglob("*.parquet"):
        path.write_bytes(b"spoiled on purpose, so that reading it would fail")
    harness.deliver([1000, 1001])
    harness.catch_up(job)
    assert job.read().count() == 301
    assert list_scratch_dirs(spark) <= initial_scratch_dirs


def test_long_running_alert_stream_does_not_leak_scratch_tables(
    spark, folder, tmp_path
):
    hospital = HospitalDataBuilder()
    stays = [hospital.patient() for _ in range(10)]
    for stay in stays:
        hospital.labs(stay, (1.0, 5), (2.0, 40))
    tables = DataFolder(spark, hospital.write(tmp_path / "data"))
    harness = FileStreamHarness(tables, "labevents", tmp_path / "feed")
    job = InjuryAlerts(folder, tables["icustays"], KIDNEY_INJURY)
    initial_scratch_dirs = list_scratch_dirs(spark)

    for index in range(20):
        harness.deliver([index])
        harness.catch_up(job)
        assert list_scratch_dirs(spark) <= initial_scratch_dirs
    assert collect_by_key(job.read(), "stay_id", "onset_time") == dict.fromkeys(
        stays, at(40)
    )
    assert spark.read.parquet((folder / "readings").path).count() == 20


def test_ingest_deduplicates_before_shuffle_and_defaults_to_rocksdb_state_store(
    tables, folder, tmp_path
):
    harness = FileStreamHarness(tables, "labevents", tmp_path / "feed")
    harness.deliver([0] * 5000 + [1, 2])
    tables.spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    query = LabIngest(folder).start(harness.stream)
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (
        state.numRowsTotal == 3 and state.customMetrics["numDroppedDuplicateRows"] == 0
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)

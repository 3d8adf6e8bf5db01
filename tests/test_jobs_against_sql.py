"""Compare every job that can be expressed in SQL with its reference query."""

import pytest

from tests.spoiled_tables import write_corrupted_copy
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, sql_settings
from wardrisk.operators import all_stays, temporal
from wardrisk.plans import (
    exchange,
    exchange_sql,
    features,
    features_sql,
    injury,
    injury_sql,
    profiles,
    profiles_sql,
    records,
    records_sql,
    refresh,
    refresh_sql,
    risk,
    risk_sql,
    score_log,
    score_log_sql,
    selection,
    selection_sql,
    study,
    study_sql,
)
from wardrisk.streaming import backfill, backfill_sql

SQL_OF_JOB = {
    study.build_cohort: study_sql.COHORT_SQL,
    study.label_outcome: study_sql.LABELLED_COHORT_SQL,
    study.build_features: study_sql.FEATURE_TABLE_SQL,
    study.run_configured_study: study_sql.HEART_FAILURE_FEATURE_TABLE_SQL,
    records.load_source_tables: records_sql.TABLE_AUDIT_SQL,
    records.export_cohort_events: records_sql.EVENT_MANIFEST_SQL,
    selection.stay_eligibility: selection_sql.STAY_ELIGIBILITY_SQL,
    selection.cohort_attrition: selection_sql.ATTRITION_SQL,
    selection.cohorts_by_condition: selection_sql.CONDITION_COHORTS_SQL,
    selection.incidence_by_group: selection_sql.INCIDENCE_SQL,
    injury.creatinine_trailing_min: injury_sql.TRAILING_MIN_SQL,
    injury.injury_evidence: injury_sql.READING_EVIDENCE_SQL,
    injury.injury_onset: injury_sql.COHORT_ONSETS_SQL,
    injury.injury_stages: injury_sql.INJURY_STAGES_SQL,
    injury.label_all_stays: injury_sql.HOSPITAL_LABELS_SQL,
    injury.label_rule_sweep: injury_sql.RULE_SWEEP_SQL,
    features.first_day_vitals: features_sql.FIRST_DAY_VITALS_SQL,
    features.first_day_labs: features_sql.FIRST_DAY_LABS_SQL,
    features.first_day_output: features_sql.FIRST_DAY_OUTPUT_SQL,
    features.comorbidity_flags: features_sql.PATIENT_FLAGS_SQL,
    features.comorbidities_at_stay: features_sql.FLAGS_AT_STAY_SQL,
    features.daily_features: features_sql.DAILY_FEATURES_SQL,
    features.features_before_onset: features_sql.FEATURES_BEFORE_ONSET_SQL,
    features.build_early_warning_set: features_sql.EARLY_WARNING_SQL,
    features.first_day_item_coverage: features_sql.ITEM_COVERAGE_SQL,
    refresh.refresh_cohort: refresh_sql.COHORT_CHANGES_SQL,
    refresh.refresh_labels_late_labs: refresh_sql.LABEL_CHANGES_SQL,
    exchange.read_extract_csv: exchange_sql.ACCEPTED_ROWS_SQL,
    exchange.reject_extract_lines: exchange_sql.REJECTED_LINES_SQL,
    exchange.infer_extract_types: exchange_sql.COLUMN_TYPES_SQL,
    exchange.export_feature_csv: exchange_sql.EXPORTED_EXTRACT_SQL,
    exchange.upsert_extract_deliveries: exchange_sql.MERGED_EXTRACT_SQL,
    profiles.missing_rates: profiles_sql.MISSING_RATES_SQL,
    profiles.cohort_characteristics: profiles_sql.CHARACTERISTICS_SQL,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT_SQL,
    profiles.feature_correlations: profiles_sql.CORRELATIONS_SQL,
    risk.knn_risk: risk_sql.NEIGHBOR_VOTES_SQL,
    risk.bayes_risk: risk_sql.BAYES_POSTERIORS_SQL,
    score_log.threshold_metrics: score_log_sql.CLASSIFICATION_METRICS_SQL,
    score_log.threshold_sweep: score_log_sql.CUTOFF_METRICS_SQL,
    score_log.roc_points: score_log_sql.ROC_POINTS_SQL,
    score_log.rank_models_by_auc: score_log_sql.AUC_RANKING_SQL,
    score_log.auc_intervals: score_log_sql.AUC_INTERVALS_SQL,
    score_log.paired_auc_differences: score_log_sql.AUC_DIFFERENCES_SQL,
    score_log.calibration_bins: score_log_sql.RELIABILITY_SQL,
    score_log.soft_vote_scores: score_log_sql.SOFT_VOTES_SQL,
    score_log.subgroup_metrics: score_log_sql.SUBGROUP_METRICS_SQL,
    backfill.stream_lab_ingest: backfill_sql.INGESTED_LABS_SQL,
    backfill.stream_injury_alerts: backfill_sql.INJURY_ALERTS_SQL,
    backfill.stream_first_day_vitals: backfill_sql.RUNNING_VITALS_SQL,
    backfill.stream_model_metrics: backfill_sql.MONTHLY_METRICS_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_OF_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def spoiled_data_dir(data_dir, tmp_path_factory) -> str:
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("spoiled"))


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(SQL_OF_JOB[job], data_dir))


@parametrize_jobs
def test_matches_sql_on_corrupted_and_skewed_tables_without_broadcast_joins(
    spark, spoiled_data_dir, job
):
    with sql_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            job(spark, spoiled_data_dir), run_sql(SQL_OF_JOB[job], spoiled_data_dir)
        )


@pytest.mark.parametrize(
    "job",
    [injury.label_all_stays, features.first_day_labs],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("paired_stays", [0, 1], ids=["every patient", "some patients"])
def test_matches_sql_with_patient_timeline_fallback(
    spark, spoiled_data_dir, monkeypatch, job, paired_stays
):
    monkeypatch.setattr(all_stays, "MAX_PAIRED_STAYS", paired_stays)
    assert_same_rows(
        job(spark, spoiled_data_dir), run_sql(SQL_OF_JOB[job], spoiled_data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        study.build_features,
        injury.injury_evidence,
        injury.label_rule_sweep,
        backfill.stream_injury_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_matches_sql_with_periods_split_across_tasks(
    spark, spoiled_data_dir, monkeypatch, job
):
    monkeypatch.setattr(temporal, "MAX_POINTS_PER_TASK", 0)
    assert_same_rows(
        job(spark, spoiled_data_dir), run_sql(SQL_OF_JOB[job], spoiled_data_dir)
    )

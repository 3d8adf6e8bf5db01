"""Feature jobs beyond the main study table: features for all stays, daily features and point-in-time features."""

from pyspark.sql import DataFrame, SparkSession

from wardrisk.operators.all_stays import measure_any_stays
from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.comorbidities import add_code_flags, flags_known_at_stay
from wardrisk.operators.landmarks import build_snapshots
from wardrisk.operators.measurements import (
    add_measurements,
    daily_measurements,
    item_coverage,
    summarize_events,
)
from wardrisk.operators.outcome import find_onsets
from wardrisk.plans.stages import StudyRun
from wardrisk.preprocessing.gaps import MAX_MISSING_RATE
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.pancreatitis import (
    COMORBIDITIES,
    KIDNEY_INJURY,
    LABEL,
    LABS,
    OUTPUT,
    STUDY,
    VITALS,
)
from wardrisk.workspace import materialize


def first_day_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each stay's vital signs over its first 24 hours."""
    tables = DataFolder(spark, data_dir)
    return add_measurements(
        _select_stay_anchors(tables), tables, VITALS, STUDY.feature_window
    ).drop("subject_id", "intime")


def first_day_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's min/max lab values over its first 24 hours."""
    tables = DataFolder(spark, data_dir)
    lab_features = measure_any_stays(
        _select_stay_anchors(tables), tables["labevents"], LABS, STUDY.feature_window
    )
    return lab_features.drop("subject_id", "intime")


def first_day_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stay's fluid output over its first 24 hours. The total is null, not 0, if there are no values."""
    tables = DataFolder(spark, data_dir)
    totals = summarize_events(
        tables["icustays"], tables, [OUTPUT], STUDY.feature_window
    )
    stays_with_totals = tables["icustays"].join(totals, "stay_id", "left")
    return stays_with_totals.selectExpr(
        "stay_id", OUTPUT.name, "coalesce(n_values, 0) AS n_values"
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every patient's comorbidities from the diagnosis codes of all their admissions."""
    tables = DataFolder(spark, data_dir)
    return add_code_flags(
        tables["patients"].select("subject_id"), tables["diagnoses_icd"], COMORBIDITIES
    )


def comorbidities_at_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comorbidities as of the start of each stay, to prevent leakage from later diagnoses."""
    tables = DataFolder(spark, data_dir)
    return flags_known_at_stay(
        tables["icustays"], tables["admissions"], tables["diagnoses_icd"], COMORBIDITIES
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the study's measurements for each of a cohort stay's first seven days."""
    tables = DataFolder(spark, data_dir)
    return daily_measurements(
        select_index_stays(tables, STUDY), tables, STUDY.measurements, days=7
    )


def features_before_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's first-day features using only events before injury onset, to prevent target leakage."""
    tables = DataFolder(spark, data_dir)
    stays = select_index_stays(tables, STUDY)
    onsets = find_onsets(stays, tables["labevents"], KIDNEY_INJURY).select(
        "stay_id", "onset_time"
    )
    labelled = stays.join(onsets, "stay_id", "left").selectExpr(
        "stay_id",
        f"int(onset_time IS NOT NULL) AS {LABEL}",
        "onset_time",
        "subject_id",
        "intime",
    )
    features = add_measurements(
        materialize(labelled),
        tables,
        STUDY.measurements,
        STUDY.feature_window,
        "onset_time",
    )
    return features.drop("subject_id", "intime")


def build_early_warning_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build point-in-time snapshots of each cohort stay every six hours, labelled by injury onset within 48 hours.

    The table is persisted as the ``early_warning`` stage, for training models that make rolling predictions.
    """
    run = StudyRun(spark, data_dir, output_dir)
    cohort = run.cohort()

    def build() -> DataFrame:
        onsets = find_onsets(cohort, run.tables["labevents"], KIDNEY_INJURY).select(
            "stay_id", "onset_time"
        )
        return build_snapshots(
            materialize(cohort.join(onsets, "stay_id", "left")),
            run.tables,
            [*VITALS, *LABS, OUTPUT],
        )

    return run.stage(
        "early_warning", build, inputs=["chartevents", "outputevents"], after="cohort"
    )


def first_day_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recorded item's first-day cohort coverage, and flag items with enough coverage to use as features."""
    tables = DataFolder(spark, data_dir)
    return item_coverage(
        select_index_stays(tables, STUDY),
        tables,
        STUDY.feature_window,
        MAX_MISSING_RATE,
    )


def _select_stay_anchors(tables: DataFolder) -> DataFrame:
    return tables["icustays"].select("stay_id", "subject_id", "intime")

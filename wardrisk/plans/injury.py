"""Kidney injury reports: label evidence, onset, staging and sensitivity analysis of the outcome definition."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardrisk.operators.all_stays import label_any_stays
from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.outcome import (
    RuleVariant,
    add_recent_min,
    compare_rule_variants,
    find_onsets,
    meets_ratio_threshold,
    evaluate_followup_readings,
    valid_readings,
)
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, LABEL, STUDY

# Parameter grid for the sensitivity analysis.
SWEEP_MIN_RISES = (0.2, 0.3, 0.5)
SWEEP_LOOKBACK_HOURS = (24, 48, 72)
SWEEP_MIN_RATIOS = (1.5, 2.0, 3.0)
SWEEP_FOLLOWUP_HOURS = (2 * 24, 7 * 24)

# KDIGO creatinine thresholds for stages 2 and 3: ratios to baseline, and an absolute value in mg/dL.
STAGE_2_RATIO = 2.0
STAGE_3_RATIO = 3.0
STAGE_3_CREATININE = 4.0


def creatinine_trailing_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 48-hour minimum, and the rise above it, for every creatinine reading in the hospital."""
    readings = valid_readings(
        DataFolder(spark, data_dir)["labevents"], KIDNEY_INJURY.items
    )
    return add_recent_min(
        readings, "subject_id", KIDNEY_INJURY.lookback_hours
    ).selectExpr(
        *readings.columns, "recent_min AS min_48h", "valuenum - recent_min AS rise"
    )


def injury_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules fired for each of the cohort's follow-up readings, so that clinicians can audit the labels."""
    tables = DataFolder(spark, data_dir)
    evidence = evaluate_followup_readings(
        select_index_stays(tables, STUDY), tables["labevents"], KIDNEY_INJURY
    )
    return evidence.withColumnRenamed("recent_min", "min_48h").select(
        "labevent_id",
        "stay_id",
        "charttime",
        "valuenum",
        "baseline_scr",
        "min_48h",
        "rise_fired",
        "ratio_fired",
    )


def injury_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onset time, triggering rule and peak creatinine for each cohort patient with kidney injury."""
    tables = DataFolder(spark, data_dir)
    onsets = find_onsets(
        select_index_stays(tables, STUDY), tables["labevents"], KIDNEY_INJURY
    )
    return onsets.drop("baseline_scr").withColumnRenamed("peak", "peak_scr")


def injury_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cohort patient a kidney injury stage from 1 to 3 based on peak creatinine, or 0 for no injury."""
    tables = DataFolder(spark, data_dir)
    stays = select_index_stays(tables, STUDY)
    peak = col("peak")
    baseline = col("baseline_scr")
    is_stage_3 = meets_ratio_threshold(peak, baseline, STAGE_3_RATIO) | (
        peak >= STAGE_3_CREATININE
    )
    stage = (
        when(is_stage_3, 3)
        .when(meets_ratio_threshold(peak, baseline, STAGE_2_RATIO), 2)
        .otherwise(1)
    )
    stages = find_onsets(stays, tables["labevents"], KIDNEY_INJURY).select(
        "stay_id", stage.alias("stage")
    )
    return (
        stays.select("stay_id", "subject_id")
        .join(stages, "stay_id", "left")
        .fillna({"stage": 0})
    )


def label_all_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline creatinine and kidney injury label for every stay, regardless of cohort eligibility."""
    tables = DataFolder(spark, data_dir)
    labelled = label_any_stays(tables["icustays"], tables["labevents"], KIDNEY_INJURY)
    return labelled.select("stay_id", "subject_id", "baseline_scr", "n_readings", LABEL)


def label_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many cohort labels change under alternative thresholds and windows."""
    tables = DataFolder(spark, data_dir)
    param_grid = product(
        SWEEP_MIN_RISES, SWEEP_LOOKBACK_HOURS, SWEEP_MIN_RATIOS, SWEEP_FOLLOWUP_HOURS
    )
    variants = [RuleVariant(*params) for params in param_grid]
    return compare_rule_variants(
        select_index_stays(tables, STUDY), tables["labevents"], KIDNEY_INJURY, variants
    ).select(
        "min_rise",
        col("lookback_hours").cast("int"),
        "min_ratio",
        (col("followup_hours") / 24).cast("int").alias("followup_days"),
        "n_patients",
        "n_positive",
        "n_gained",
        "n_lost",
    )

"""Incremental refresh jobs: write an earlier cohort snapshot, merge in newer records and report the changes."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardrisk.functions.times import shift_time
from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.outcome import add_baseline, label_stays
from wardrisk.operators.refresh import merge_late_labs, merge_new_admissions
from wardrisk.sources.events import LATE_AFTER_HOURS
from wardrisk.sources.stored import KeyedTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, LABEL, STUDY
from wardrisk.workspace import output_folder


def refresh_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2154-01-01 00:00:00",
) -> DataFrame:
    """Write the cohort for admissions discharged before ``cutoff``, then merge in the remaining records.

    Returns one row per patient in either snapshot, with the change type: 'inserted', 'deleted', 'updated' or
    'unchanged'.
    """
    tables = DataFolder(spark, data_dir)
    discharged_df = tables["admissions"].where(
        col("dischtime") < lit(cutoff).cast("timestamp_ntz")
    )
    snapshot_tables = {
        name: tables[name].join(discharged_df, "hadm_id", "left_semi")
        for name in ("icustays", "diagnoses_icd")
    }
    new_stays_df, new_diagnoses_df = (
        tables[name].join(discharged_df, "hadm_id", "left_anti")
        for name in snapshot_tables
    )

    cohort_table = KeyedTable(
        output_folder(spark, output_dir) / "refreshed_cohort", ["subject_id"]
    )
    snapshot_df = cohort_table.write(
        add_baseline(
            select_index_stays(ChainMap(snapshot_tables, tables), STUDY),
            tables["labevents"],
            KIDNEY_INJURY,
        )
    )
    merge_new_admissions(cohort_table, tables, new_stays_df, new_diagnoses_df, STUDY)

    change_type = (
        when(col("old_stay_id").isNull(), "inserted")
        .when(col("stay_id").isNull(), "deleted")
        .when(col("old_stay_id") != col("stay_id"), "updated")
        .otherwise("unchanged")
    )
    joined_df = snapshot_df.selectExpr("subject_id", "stay_id AS old_stay_id").join(
        cohort_table.read(), "subject_id", "full"
    )
    return joined_df.select(
        "subject_id",
        "old_stay_id",
        "stay_id",
        "baseline_scr",
        change_type.alias("change"),
    )


def refresh_labels_late_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labels computed from on-time lab results, then update them with late-arriving results.

    A result is late if its ``storetime`` is null or more than a day after its ``charttime``.
    """
    tables = DataFolder(spark, data_dir)
    labs_df = tables["labevents"]
    is_on_time = (
        col("storetime") <= shift_time(col("charttime"), LATE_AFTER_HOURS)
    ).eqNullSafe(True)

    labels_table = KeyedTable(
        output_folder(spark, output_dir) / "refreshed_labels", ["subject_id"]
    )
    snapshot_df = labels_table.write(
        label_stays(
            select_index_stays(tables, STUDY), labs_df.where(is_on_time), KIDNEY_INJURY
        ).drop("n_readings")
    )
    merge_late_labs(labels_table, labs_df, labs_df.where(~is_on_time), KIDNEY_INJURY)

    old_labels_df = snapshot_df.selectExpr(
        "subject_id", "baseline_scr AS old_baseline_scr", f"{LABEL} AS old_outcome"
    )
    return old_labels_df.join(labels_table.read(), "subject_id").selectExpr(
        "subject_id",
        "stay_id",
        "old_baseline_scr",
        "baseline_scr",
        "old_outcome",
        LABEL,
        f"NOT (old_baseline_scr <=> baseline_scr AND old_outcome = {LABEL}) AS changed",
    )

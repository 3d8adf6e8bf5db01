"""Incrementally refresh stored tables as new records arrive.

Each refresh recomputes only the affected patients or stays and merges the rows that changed. New rows never depend
on the old ones, so a refresh is idempotent and can safely be rerun, whether it completed or was interrupted.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number, struct, when

from wardrisk.functions.sql_text import quoted
from wardrisk.operators.cohort import (
    keys_with_diagnosis,
    include_matching,
    select_index_stays,
)
from wardrisk.operators.outcome import add_baseline, label_stays, join_stay_readings
from wardrisk.sources.stored import KeyedTable
from wardrisk.sources.tables import TableSet
from wardrisk.studies.definition import OutcomeRule, Study
from wardrisk.workspace import materialize


def merge_new_admissions(
    cohort: KeyedTable,
    tables: TableSet,
    new_stays: DataFrame,
    new_diagnoses: DataFrame,
    study: Study,
) -> None:
    """Insert, update and delete cohort patients. ``tables`` must contain all records, including the new ones."""
    newly_included = include_matching(
        tables["icustays"], new_diagnoses, study.inclusion
    )
    newly_excluded = keys_with_diagnosis(new_diagnoses, study.exclusion, "subject_id")
    affected_patients = materialize(
        new_stays.select("subject_id")
        .union(newly_included.select("subject_id"))
        .union(newly_excluded)
        .distinct()
    )
    scoped_tables = ChainMap(
        {
            "icustays": tables["icustays"].join(
                affected_patients, "subject_id", "left_semi"
            )
        },
        tables,
    )
    stays = select_index_stays(scoped_tables, study)
    existing = cohort.read().join(affected_patients, "subject_id", "left_semi")
    cohort.merge(
        upserts=add_baseline(stays, tables["labevents"], study.outcome).subtract(
            existing
        ),
        deleted_keys=existing.join(stays, "subject_id", "left_anti"),
    )


def merge_late_labs(
    labelled_stays: KeyedTable, labs: DataFrame, late_labs: DataFrame, rule: OutcomeRule
) -> None:
    """Update baselines and labels for late-arriving readings. ``labs`` must contain all readings, including these."""
    existing = labelled_stays.read()
    affected_stays = (
        join_stay_readings(existing, late_labs, rule, rule.whole_window)
        .select("stay_id")
        .distinct()
    )
    before = materialize(
        existing.join(affected_stays, "stay_id", "left_semi").select(existing.columns)
    )
    after = label_stays(before.drop(rule.baseline, rule.label), labs, rule).select(
        existing.columns
    )
    labelled_stays.merge(after.subtract(before))


def add_lineage_columns(extract: DataFrame) -> DataFrame:
    """Initialize the original extract with the lineage columns that ``merge_deliveries`` maintains."""
    return extract.selectExpr(
        "*",
        "bigint(NULL) AS line_id",
        "cast(NULL AS timestamp_ntz) AS received_at",
        "'kept' AS action",
    )


def merge_deliveries(extract: KeyedTable, accepted: DataFrame) -> None:
    """Upsert the latest delivered record for each stay into the extract.

    Each stored row tracks its source line and is only overwritten by a later one, so files can be merged in any
    order and more than once. The ``action`` column indicates whether the stay was in the original extract.
    """
    existing = extract.read()
    latest_first = Window.partitionBy("stay_id").orderBy(
        desc_nulls_last("received_at"), desc("line_id")
    )
    latest = accepted.withColumn("_age", row_number().over(latest_first)).where(
        "_age = 1"
    )
    version = struct("received_at", "line_id")
    lineage = existing.select(
        "stay_id",
        version.alias("_stored_arrival"),
        col("action").alias("_stored_action"),
    )
    upserts = latest.join(lineage, "stay_id", "left").where(
        col("_stored_arrival").isNull() | (version > col("_stored_arrival"))
    )
    action = when(col("_stored_action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    extract.merge(
        upserts.withColumn("action", action).select(*map(quoted, existing.columns))
    )

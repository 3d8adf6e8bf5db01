"""Cohort selection reports: eligibility, attrition, per-condition cohorts and incidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, year

from wardrisk.operators.cohort import (
    compute_attrition,
    select_index_stays,
    select_index_stays_by_condition,
    audit_stay_eligibility,
)
from wardrisk.operators.feature_table import attach_attributes, compute_incidence
from wardrisk.operators.outcome import label_stays
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import ATTRIBUTES
from wardrisk.studies.pancreatitis import COMORBIDITIES, KIDNEY_INJURY, LABEL, STUDY
from wardrisk.workspace import materialize


def stay_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay with its admission age, length of stay and the reason it was selected or excluded."""
    return audit_stay_eligibility(DataFolder(spark, data_dir), STUDY)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays and patients remaining after each selection criterion, for the study's flow diagram."""
    return compute_attrition(DataFolder(spark, data_dir), STUDY)


def cohorts_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled cohort per comorbidity in a single pass, using each as the inclusion diagnosis.

    Stays are deduplicated across cohorts so that each is labelled only once.
    """
    tables = DataFolder(spark, data_dir)
    cohorts_df = select_index_stays_by_condition(tables, STUDY, COMORBIDITIES)
    distinct_stays_df = materialize(
        cohorts_df.select("subject_id", "stay_id", "intime").distinct()
    )
    labelled_df = label_stays(
        distinct_stays_df, tables["labevents"], KIDNEY_INJURY
    ).select("stay_id", "baseline_scr", LABEL)
    return cohorts_df.join(labelled_df, "stay_id").select(
        "condition_name",
        "subject_id",
        "stay_id",
        "admission_age",
        "baseline_scr",
        LABEL,
    )


def incidence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's kidney injury incidence overall and by demographic group, admission type and year."""
    tables = DataFolder(spark, data_dir)
    labelled_df = label_stays(
        select_index_stays(tables, STUDY), tables["labevents"], KIDNEY_INJURY
    )
    dimensions = {
        "all": lit("all"),
        **{name: col(name) for name in ATTRIBUTES},
        "age_decade": floor(col("admission_age") / 10) * 10,
        "year": year("intime"),
    }
    return compute_incidence(attach_attributes(labelled_df, tables), LABEL, dimensions)

"""Build a study's wide feature table and compute outcome incidence by group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from wardrisk.functions.sql_text import quoted
from wardrisk.operators.comorbidities import add_code_flags
from wardrisk.operators.measurements import add_measurements
from wardrisk.sources.tables import TableSet
from wardrisk.studies.definition import ADMISSION_ATTRIBUTES, PATIENT_ATTRIBUTES, Study


def attach_attributes(stays: DataFrame, tables: TableSet) -> DataFrame:
    """Add the categorical patient and admission attributes. Stays missing either record are dropped."""
    patients = tables["patients"].select("subject_id", *PATIENT_ATTRIBUTES)
    admissions = tables["admissions"].select("hadm_id", *ADMISSION_ATTRIBUTES)
    return stays.join(admissions, "hadm_id").join(patients, "subject_id")


def build_feature_table(
    labelled: DataFrame, tables: TableSet, study: Study
) -> DataFrame:
    """Add attributes, measurements and comorbidities to a labelled cohort, keeping rows with missing values.

    The narrow tables are joined first, so the wide rows are only ever partitioned by stay_id.
    """
    enriched = add_code_flags(
        attach_attributes(labelled, tables),
        tables["diagnoses_icd"],
        study.comorbidities,
    )
    anchors = labelled.select("subject_id", "stay_id", "intime")
    features = add_measurements(
        anchors, tables, study.measurements, study.feature_window
    )
    return enriched.join(features.drop("subject_id", "intime"), "stay_id").select(
        *map(quoted, study.table_columns)
    )


def explode_dimensions(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Repeat each row per dimension, adding its name as ``dimension`` and its string value as ``group_value``."""
    dimension_structs = [
        struct(lit(name).alias("dimension"), value.cast("string").alias("group_value"))
        for name, value in dimensions.items()
    ]
    return df.select("*", inline(array(*dimension_structs)))


def compute_incidence(
    labelled: DataFrame, label: str, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute the patient count, positive count and incidence per dimension and group in a single aggregation."""
    counts = (
        explode_dimensions(labelled, dimensions)
        .groupBy("dimension", "group_value")
        .agg(
            count("*").alias("n_patients"),
            count_if(col(label) == 1).alias("n_positive"),
        )
    )
    return counts.withColumn("incidence", col("n_positive") / col("n_patients"))

"""Cohort selection and attrition reporting for a study's ICU stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    row_number,
    when,
)

from wardrisk.functions.codes import match_code_set
from wardrisk.functions.times import anchored_age, duration_hours
from wardrisk.operators.joins import prepare_for_skew_join
from wardrisk.sources.tables import TableSet
from wardrisk.studies.definition import ID_COLUMNS, CodeSet, Study
from wardrisk.workspace import materialize

STAY_COLUMNS = (*ID_COLUMNS, "intime", "outtime", "admission_age")


def keys_with_diagnosis(diagnoses: DataFrame, codes: CodeSet, key: str) -> DataFrame:
    """Return the distinct admission or patient keys that have a diagnosis in ``codes``."""
    return prepare_for_skew_join(
        diagnoses.where(match_code_set(codes)).select(key).distinct(), key
    )


def include_matching(
    stays: DataFrame, diagnoses: DataFrame, codes: CodeSet, key: str = "hadm_id"
) -> DataFrame:
    return stays.join(keys_with_diagnosis(diagnoses, codes, key), key, "left_semi")


def exclude_matching(
    stays: DataFrame, diagnoses: DataFrame, codes: CodeSet, key: str = "subject_id"
) -> DataFrame:
    return stays.join(keys_with_diagnosis(diagnoses, codes, key), key, "left_anti")


def first_episode(stays: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Return the earliest stay for each key, breaking ties by the lowest stay_id.

    Spark also applies the limit before the shuffle, so each task shuffles at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy("intime", "stay_id")
    return (
        stays.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def filter_eligible(stays: DataFrame, tables: TableSet, study: Study) -> DataFrame:
    """Filter stays by every study criterion except the inclusion codes, and add admission_age."""
    long_enough = stays.where(_stay_hours() >= study.min_stay_hours)
    not_excluded = exclude_matching(
        long_enough, tables["diagnoses_icd"], study.exclusion
    )
    with_age = not_excluded.join(tables["patients"], "subject_id").withColumn(
        "admission_age", _admission_age()
    )
    return with_age.where(col("admission_age") >= study.min_age).select(*STAY_COLUMNS)


def select_index_stays(tables: TableSet, study: Study) -> DataFrame:
    """Select each patient's first eligible stay, which may not be their first stay overall.

    The result is materialized because downstream steps join it to the event tables more than once.
    """
    included = include_matching(
        tables["icustays"], tables["diagnoses_icd"], study.inclusion
    )
    return materialize(first_episode(filter_eligible(included, tables, study)))


def select_index_stays_by_condition(
    tables: TableSet, study: Study, conditions: Sequence[CodeSet]
) -> DataFrame:
    """Select index stays per condition_name, using each of ``conditions`` in place of the inclusion codes."""
    matched = array_compact(
        array(*(when(match_code_set(codes), codes.name) for codes in conditions))
    )
    admission_conditions = (
        tables["diagnoses_icd"]
        .select("hadm_id", explode(matched).alias("condition_name"))
        .distinct()
    )
    candidates = filter_eligible(tables["icustays"], tables, study).join(
        admission_conditions, "hadm_id"
    )
    return materialize(first_episode(candidates, ["condition_name", "subject_id"]))


def audit_stay_eligibility(tables: TableSet, study: Study) -> DataFrame:
    """Return every stay with its admission age, length and verdict: the first exclusion reason, or 'selected'."""
    criteria = _eligibility_criteria(study)
    evaluated = materialize(_evaluate_criteria(tables, study))
    selected = first_episode(evaluated.where(col("passed") == len(criteria)))
    verdicts = array(*(lit(verdict) for _, verdict, _ in criteria), lit("later_stay"))
    return evaluated.join(
        selected.select("stay_id", lit("selected").alias("verdict")), "stay_id", "left"
    ).select(
        "stay_id",
        "subject_id",
        "admission_age",
        "stay_hours",
        coalesce("verdict", verdicts[col("passed")]).alias("verdict"),
    )


def compute_attrition(tables: TableSet, study: Study) -> DataFrame:
    """Count the stays and patients remaining after each criterion, from all stays down to the final cohort."""
    step_names = ["all_stays", *(name for name, _, _ in _eligibility_criteria(study))]
    steps = range(len(step_names))
    by_patient = (
        _evaluate_criteria(tables, study)
        .groupBy("subject_id")
        .agg(*(count_if(col("passed") >= step).alias(f"left_{step}") for step in steps))
    )
    stay_counts = [coalesce(F.sum(f"left_{step}"), lit(0)) for step in steps]
    patient_counts = [count_if(col(f"left_{step}") > 0) for step in steps]
    # The last step keeps one stay per remaining patient, so its stay count equals the patient count.
    totals = by_patient.agg(
        array(*stay_counts, patient_counts[-1]).alias("stays"),
        array(*patient_counts, patient_counts[-1]).alias("patients"),
    )
    return totals.select(
        "*", posexplode(lit([*step_names, "first_stay"])).alias("step", "criterion")
    ).selectExpr(
        "step",
        "criterion",
        "stays[step] AS n_stays",
        "patients[step] AS n_patients",
        "stays[greatest(step - 1, 0)] - stays[step] AS n_removed",
    )


def _admission_age() -> Column:
    return anchored_age(col("intime"), col("anchor_year"), col("anchor_age"))


def _stay_hours() -> Column:
    return duration_hours(col("intime"), col("outtime"))


def _eligibility_criteria(study: Study) -> list[tuple[str, str, Column]]:
    """Return (name, failure verdict, predicate) for each criterion, in evaluation order."""
    return [
        (
            study.inclusion.name,
            f"no_{study.inclusion.name}",
            col("included").isNotNull(),
        ),
        ("known_patient", "unknown_patient", col("known").isNotNull()),
        (f"no_{study.exclusion.name}", study.exclusion.name, col("excluded").isNull()),
        ("adult", "not_adult", col("admission_age") >= study.min_age),
        ("full_day", "short_stay", col("stay_hours") >= study.min_stay_hours),
    ]


def _evaluate_criteria(tables: TableSet, study: Study) -> DataFrame:
    """Return every stay with ``passed``, the number of criteria it meets before its first failure."""
    diagnoses = tables["diagnoses_icd"]
    flag = lit(True)
    enriched = (
        tables["icustays"]
        .join(
            keys_with_diagnosis(diagnoses, study.inclusion, "hadm_id").withColumn(
                "included", flag
            ),
            "hadm_id",
            "left",
        )
        .join(tables["patients"].withColumn("known", flag), "subject_id", "left")
        .join(
            keys_with_diagnosis(diagnoses, study.exclusion, "subject_id").withColumn(
                "excluded", flag
            ),
            "subject_id",
            "left",
        )
        .withColumns({"admission_age": _admission_age(), "stay_hours": _stay_hours()})
    )
    criteria = _eligibility_criteria(study)
    failures = [
        when(~predicate.eqNullSafe(True), step)
        for step, (_, _, predicate) in enumerate(criteria)
    ]
    passed = coalesce(*failures, lit(len(criteria)))
    return enriched.select(
        "stay_id",
        "subject_id",
        "intime",
        "admission_age",
        "stay_hours",
        passed.alias("passed"),
    )

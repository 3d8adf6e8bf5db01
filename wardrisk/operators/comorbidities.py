"""Comorbidity flags from diagnosis codes. Diagnoses are aggregated to one row per key before any join."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or

from wardrisk.functions.codes import match_code_set
from wardrisk.functions.sql_text import quoted
from wardrisk.operators.ordered import OrderedGroups
from wardrisk.studies.definition import CodeSet


def add_code_flags(
    df: DataFrame, diagnoses: DataFrame, conditions: Sequence[CodeSet]
) -> DataFrame:
    """Add a 0/1 column per condition, set if the patient has a matching code on any admission, past or future."""
    if not conditions:
        return df
    matching_diagnoses = diagnoses.where(reduce(or_, map(match_code_set, conditions)))
    patient_flags = matching_diagnoses.groupBy("subject_id").agg(
        *_any_match(conditions)
    )
    flag_exprs = [
        f"int({quoted(codes.name)} IS TRUE) AS {quoted(codes.name)}"
        for codes in conditions
    ]
    return df.join(patient_flags, "subject_id", "left").selectExpr(
        *map(quoted, df.columns), *flag_exprs
    )


def flags_known_at_stay(
    stays: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    conditions: Sequence[CodeSet],
) -> DataFrame:
    """Compute n_prior_admissions and point-in-time flags per stay, from coded admissions discharged by its intime.

    Discharges and stays are unioned into one timeline per patient, and the flags come from running totals over the
    discharges. This avoids a range join between stays and admissions.
    """
    counter_cols = [f"condition_{i}" for i in range(len(conditions))]
    admission_flags = diagnoses.groupBy("subject_id", "hadm_id").agg(
        *_any_match(conditions)
    )
    discharges = admission_flags.join(
        admissions.select("hadm_id", "dischtime").dropna(), "hadm_id"
    ).selectExpr(
        "subject_id",
        "dischtime AS time",
        "false AS is_stay",
        "hadm_id AS id",
        "1 AS admissions",
        *(
            f"int({quoted(codes.name)} IS TRUE) AS {counter}"
            for codes, counter in zip(conditions, counter_cols)
        ),
    )
    stay_starts = stays.selectExpr(
        "subject_id", "intime", "true", "stay_id", *["0"] * (1 + len(counter_cols))
    )
    # A null intime sorts before every discharge. On equal timestamps, the discharge sorts first.
    timeline = OrderedGroups.of(
        discharges.union(stay_starts), ["subject_id"], ["time", "is_stay", "id"]
    )
    return (
        timeline.accumulate("admissions", *counter_cols)
        .rows.where("is_stay")
        .selectExpr(
            "id AS stay_id",
            "subject_id",
            "running_admissions AS n_prior_admissions",
            *(
                f"int(running_{counter} > 0) AS {quoted(codes.name)}"
                for codes, counter in zip(conditions, counter_cols)
            ),
        )
    )


def _any_match(conditions: Sequence[CodeSet]) -> list[Column]:
    return [bool_or(match_code_set(codes)).alias(codes.name) for codes in conditions]

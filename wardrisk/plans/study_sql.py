"""The study's stages in DuckDB SQL, written with the plain joins and subqueries that the jobs avoid.

The functions build fragments that the other SQL modules share. Each takes a query of stays.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from wardrisk.sources.events import EVENT_TABLES
from wardrisk.studies.definition import (
    CodeRule,
    CodeSet,
    Measurement,
    OutcomeRule,
    Study,
    TimeWindow,
)
from wardrisk.studies.examples import HEART_FAILURE
from wardrisk.studies.pancreatitis import STUDY


def diagnosis_predicate(codes: CodeSet) -> str:
    """A test of the diagnosis ``d``."""

    def meets(rules: Sequence[CodeRule]) -> str:
        tests = [
            f"translate(d.icd_code, '{ascii_lowercase}', '{ascii_uppercase}') "
            f"LIKE '{rule.code}{'' if rule.exact else '%'}'"
            + ("" if rule.version is None else f" AND d.icd_version = {rule.version}")
            for rule in rules
        ]
        return f"coalesce({' OR '.join(tests) or 'false'}, false)"

    return f"({meets(codes.rules)} AND NOT {meets(codes.unless)})"


def window_predicate(window: TimeWindow) -> str:
    """A test of the event ``e`` against the stay ``s``."""
    return f"e.charttime BETWEEN s.intime + to_hours({window.start_hours}) AND s.intime + to_hours({window.end_hours})"


def marker_readings_sql(rule: OutcomeRule, labs: str = "labevents") -> str:
    return f"""
    SELECT DISTINCT labevent_id, subject_id, charttime, valuenum FROM {labs}
    WHERE itemid IN {list(rule.items)} AND valuenum > 0 AND NOT isnan(valuenum) AND charttime IS NOT NULL"""


def first_stays_sql(
    study: Study, stays: str = "icustays", diagnoses: str = "diagnoses_icd"
) -> str:
    return f"""
    SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime,
           (year(s.intime) - p.anchor_year + p.anchor_age)::INT AS admission_age
    FROM {stays} s JOIN patients p ON p.subject_id = s.subject_id
    WHERE EXISTS (FROM {diagnoses} d WHERE d.hadm_id = s.hadm_id AND {diagnosis_predicate(study.inclusion)})
      AND NOT EXISTS (FROM {diagnoses} d WHERE d.subject_id = s.subject_id AND {diagnosis_predicate(study.exclusion)})
      AND admission_age >= {study.min_age} AND s.outtime >= s.intime + to_hours({study.min_stay_hours})
    QUALIFY row_number() OVER (PARTITION BY s.subject_id ORDER BY s.intime, s.stay_id) = 1"""


def with_baseline_sql(stays: str, rule: OutcomeRule, labs: str = "labevents") -> str:
    return f"""
    SELECT s.*, (
        SELECT min(e.valuenum) FROM ({marker_readings_sql(rule, labs)}) e
        WHERE e.subject_id = s.subject_id AND {window_predicate(rule.baseline_window)}) AS {rule.baseline}
    FROM ({stays}) s"""


def reading_evidence_sql(
    cohort: str, rule: OutcomeRule, labs: str = "labevents"
) -> str:
    return f"""
    WITH followup AS (
        SELECT e.labevent_id, s.stay_id, e.charttime, e.valuenum, s.{rule.baseline}
        FROM ({cohort}) s JOIN ({marker_readings_sql(rule, labs)}) e
          ON e.subject_id = s.subject_id AND {window_predicate(rule.followup_window)})
    SELECT r.*, min(past.valuenum) AS min_48h,
           r.valuenum - min(past.valuenum) >= {rule.min_rise}::DOUBLE AS rise_fired,
           coalesce(r.valuenum / r.{rule.baseline} >= {rule.min_ratio}::DOUBLE, false) AS ratio_fired
    FROM followup r JOIN followup past
      ON past.stay_id = r.stay_id
      AND past.charttime BETWEEN r.charttime - to_hours({rule.lookback_hours}) AND r.charttime
    GROUP BY r.labevent_id, r.stay_id, r.charttime, r.valuenum, r.{rule.baseline}"""


def with_label_sql(cohort: str, rule: OutcomeRule, labs: str = "labevents") -> str:
    fired = f"SELECT stay_id FROM ({reading_evidence_sql(cohort, rule, labs)}) WHERE rise_fired OR ratio_fired"
    return f"SELECT *, (stay_id IN ({fired}))::INT AS {rule.label} FROM ({cohort})"


def measurement_sql(
    measurement: Measurement,
    window: TimeWindow,
    statistic: str | None = None,
    also: str = "true",
) -> str:
    """A scalar subquery for the stay ``s``."""
    table = EVENT_TABLES[measurement.source]
    is_item = f"e.itemid IN {list(measurement.items)}" if measurement.items else "true"
    return f"""(
        SELECT {statistic or measurement.statistic}(e.{table.value}) FROM {measurement.source} e
        WHERE e.{table.owner} = s.{table.owner} AND {is_item} AND NOT isnan(e.{table.value})
          AND {window_predicate(window)} AND {also})"""


def measurement_columns(
    measurements: Sequence[Measurement], window: TimeWindow, also: str = "true"
) -> str:
    return ", ".join(
        f"{measurement_sql(each, window, also=also)} AS {each.name}"
        for each in measurements
    )


def flag_columns(
    conditions: Sequence[CodeSet], diagnoses: str = "diagnoses_icd", also: str = "true"
) -> str:
    return ", ".join(
        f"(EXISTS (FROM {diagnoses} d WHERE d.subject_id = s.subject_id AND {diagnosis_predicate(codes)} AND {also}))::INT"
        f" AS {codes.name}"
        for codes in conditions
    )


def _feature_table_sql(study: Study) -> str:
    rule = study.outcome
    return f"""
    WITH labelled AS MATERIALIZED ({with_label_sql(with_baseline_sql(first_stays_sql(study), rule), rule)}),
         measures AS MATERIALIZED (
            SELECT stay_id, {measurement_columns(study.measurements, study.feature_window)} FROM icustays s),
         flags AS MATERIALIZED (SELECT subject_id, {flag_columns(study.comorbidities)} FROM patients s)
    SELECT s.subject_id, s.hadm_id, s.stay_id, s.admission_age, p.gender, a.race, a.insurance, a.admission_type,
           s.{rule.label}, s.{rule.baseline}, m.* EXCLUDE (stay_id), f.* EXCLUDE (subject_id)
    FROM labelled s JOIN patients p ON p.subject_id = s.subject_id JOIN admissions a ON a.hadm_id = s.hadm_id
    JOIN measures m ON m.stay_id = s.stay_id JOIN flags f ON f.subject_id = s.subject_id"""


COHORT_SQL = with_baseline_sql(first_stays_sql(STUDY), STUDY.outcome)
LABELLED_COHORT_SQL = with_label_sql(COHORT_SQL, STUDY.outcome)
FEATURE_TABLE_SQL = _feature_table_sql(STUDY)
HEART_FAILURE_FEATURE_TABLE_SQL = _feature_table_sql(HEART_FAILURE)

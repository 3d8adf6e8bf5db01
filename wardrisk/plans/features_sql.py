"""DuckDB reference queries for the feature jobs."""

from wardrisk.plans.injury_sql import COHORT_ONSETS_SQL
from wardrisk.plans.study_sql import (
    COHORT_SQL,
    LABELLED_COHORT_SQL,
    flag_columns,
    window_predicate,
    measurement_sql,
    measurement_columns,
)
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.studies.definition import Measurement, TimeWindow
from wardrisk.studies.pancreatitis import COMORBIDITIES, LABS, OUTPUT, STUDY, VITALS

_FIRST_DAY_WINDOW = TimeWindow(0, 24)
_PREVIOUS_DAY_WINDOW = TimeWindow(-24, 0)

FIRST_DAY_VITALS_SQL = (
    f"SELECT stay_id, {measurement_columns(VITALS, _FIRST_DAY_WINDOW)} FROM icustays s"
)

FIRST_DAY_LABS_SQL = (
    f"SELECT stay_id, {measurement_columns(LABS, _FIRST_DAY_WINDOW)} FROM icustays s"
)

FIRST_DAY_OUTPUT_SQL = f"""
SELECT stay_id, {measurement_columns([OUTPUT], _FIRST_DAY_WINDOW)}, {measurement_sql(OUTPUT, _FIRST_DAY_WINDOW, "count")} AS n_values FROM icustays s
"""

PATIENT_FLAGS_SQL = f"SELECT subject_id, {flag_columns(COMORBIDITIES)} FROM patients s"

FLAGS_AT_STAY_SQL = f"""
WITH dated AS (SELECT d.*, a.dischtime FROM diagnoses_icd d JOIN admissions a ON a.hadm_id = d.hadm_id)
SELECT stay_id, subject_id,
       (SELECT count(DISTINCT d.hadm_id) FROM dated d WHERE d.subject_id = s.subject_id AND d.dischtime <= s.intime)
           AS n_prior_admissions,
       {flag_columns(COMORBIDITIES, "dated", "d.dischtime <= s.intime")}
FROM icustays s
"""

_DAILY_VALUES = " UNION ALL ".join(
    f"""SELECT stay_id, stay_day, '{measurement.name}' AS feature, {measurement_sql(measurement, _FIRST_DAY_WINDOW)} AS value,
               {measurement_sql(measurement, _FIRST_DAY_WINDOW, "count")} AS n_values FROM days s"""
    for measurement in STUDY.measurements
)

DAILY_FEATURES_SQL = f"""
WITH days AS (
    SELECT subject_id, stay_id, stay_day::INT AS stay_day, intime + to_days(stay_day::INT) AS intime
    FROM ({COHORT_SQL}), range(7) r(stay_day))
SELECT * FROM ({_DAILY_VALUES}) WHERE n_values > 0
"""

FEATURES_BEFORE_ONSET_SQL = f"""
WITH stays AS (
    SELECT l.*, o.onset_time FROM ({LABELLED_COHORT_SQL}) l LEFT JOIN ({COHORT_ONSETS_SQL}) o ON o.stay_id = l.stay_id)
SELECT stay_id, aki_outcome, onset_time,
       {measurement_columns(STUDY.measurements, _FIRST_DAY_WINDOW, "e.charttime < coalesce(s.onset_time, 'infinity')")}
FROM stays s
"""


def _as_of_measurement_sql(measurement: Measurement) -> str:
    """Build a scalar subquery for the latest value as of snapshot ``s``, whose ``intime`` is the snapshot time."""
    table = EVENT_TABLES[measurement.source]
    return f"""(
        SELECT first(e.{table.value} ORDER BY e.charttime DESC, e.storetime DESC, e.{table.value} DESC)
        FROM {measurement.source} e
        WHERE e.{table.owner} = s.{table.owner} AND e.itemid IN {list(measurement.items)}
          AND NOT isnan(e.{table.value}) AND {window_predicate(_PREVIOUS_DAY_WINDOW)} AND e.storetime <= s.intime
    ) AS {measurement.name.rpartition("_")[0]}_last"""


EARLY_WARNING_SQL = f"""
WITH snapshots AS (
    SELECT c.stay_id, c.subject_id, c.intime + to_hours(hours) AS as_of, as_of AS intime, o.onset_time
    FROM ({COHORT_SQL}) c LEFT JOIN ({COHORT_ONSETS_SQL}) o ON o.stay_id = c.stay_id, range(6, 121, 6) r(hours)
    WHERE as_of < least(c.outtime, o.onset_time))
SELECT stay_id, as_of, coalesce(onset_time <= as_of + to_hours(48), false)::INT AS label,
       {", ".join(map(_as_of_measurement_sql, [*VITALS, *LABS]))},
       {measurement_columns([OUTPUT], _PREVIOUS_DAY_WINDOW, "e.storetime <= s.intime")}
FROM snapshots s
"""

_FIRST_DAY_EVENTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, e.itemid, s.stay_id
        FROM cohort s JOIN {source} e ON e.{table.owner} = s.{table.owner} AND {window_predicate(_FIRST_DAY_WINDOW)}
        WHERE e.itemid IS NOT NULL AND NOT isnan(e.{table.value})"""
    for source, table in EVENT_TABLES.items()
)

ITEM_COVERAGE_SQL = f"""
WITH cohort AS ({COHORT_SQL})
SELECT source, itemid, count(*) AS n_values, count(DISTINCT stay_id) AS n_stays,
       (n - n_stays) / n AS missing_rate, 5 * (n - n_stays) <= n AS usable
FROM ({_FIRST_DAY_EVENTS}), (SELECT count(*) AS n FROM cohort)
GROUP BY source, itemid, n
"""

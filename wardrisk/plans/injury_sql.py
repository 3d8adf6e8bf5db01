"""DuckDB reference queries for the kidney injury reports."""

from wardrisk.plans.study_sql import (
    COHORT_SQL,
    LABELLED_COHORT_SQL,
    reading_evidence_sql,
    marker_readings_sql,
    with_baseline_sql,
)
from wardrisk.studies.pancreatitis import KIDNEY_INJURY

_READINGS = marker_readings_sql(KIDNEY_INJURY)
_ALL_STAYS = with_baseline_sql("FROM icustays", KIDNEY_INJURY)


def _onsets_sql(stays_sql: str) -> str:
    return f"""
    WITH readings AS (
        SELECT *, min(charttime) FILTER (rise_fired OR ratio_fired) OVER (PARTITION BY stay_id) AS onset_time,
               max(valuenum) OVER (PARTITION BY stay_id) AS peak_scr
        FROM ({reading_evidence_sql(stays_sql, KIDNEY_INJURY)}))
    SELECT stay_id, subject_id, baseline_scr, onset_time,
           date_diff('microsecond', intime, onset_time) / 3600e6 AS hours_to_onset,
           CASE WHEN NOT bool_or(ratio_fired AND charttime = onset_time) THEN 'rise'
                WHEN NOT bool_or(rise_fired AND charttime = onset_time) THEN 'ratio' ELSE 'both' END AS onset_rule,
           peak_scr, min(charttime) FILTER (valuenum = peak_scr) AS peak_time
    FROM readings JOIN icustays USING (stay_id) WHERE onset_time IS NOT NULL
    GROUP BY stay_id, subject_id, baseline_scr, intime, onset_time, peak_scr"""


TRAILING_MIN_SQL = f"""
SELECT r.*, min(past.valuenum) AS min_48h, r.valuenum - min_48h AS rise
FROM ({_READINGS}) r JOIN ({_READINGS}) past
  ON past.subject_id = r.subject_id AND past.charttime BETWEEN r.charttime - INTERVAL 48 HOUR AND r.charttime
GROUP BY r.labevent_id, r.subject_id, r.charttime, r.valuenum
"""

READING_EVIDENCE_SQL = reading_evidence_sql(COHORT_SQL, KIDNEY_INJURY)

COHORT_ONSETS_SQL = f"SELECT * EXCLUDE (baseline_scr) FROM ({_onsets_sql(COHORT_SQL)})"

HOSPITAL_ONSETS_SQL = _onsets_sql(_ALL_STAYS)

INJURY_STAGES_SQL = f"""
SELECT s.stay_id, s.subject_id,
       s.aki_outcome * max(CASE WHEN valuenum >= 4 OR valuenum / s.baseline_scr >= 3 THEN 3
                                WHEN valuenum / s.baseline_scr >= 2 THEN 2 ELSE 1 END) AS stage
FROM ({LABELLED_COHORT_SQL}) s LEFT JOIN ({READING_EVIDENCE_SQL}) r ON r.stay_id = s.stay_id
GROUP BY s.stay_id, s.subject_id, s.aki_outcome
"""

HOSPITAL_LABELS_SQL = f"""
SELECT s.stay_id, s.subject_id, s.baseline_scr, count(r.labevent_id) AS n_readings,
       coalesce(bool_or(r.rise_fired OR r.ratio_fired), false)::INT AS aki_outcome
FROM ({_ALL_STAYS}) s LEFT JOIN ({reading_evidence_sql(_ALL_STAYS, KIDNEY_INJURY)}) r ON r.stay_id = s.stay_id
GROUP BY s.stay_id, s.subject_id, s.baseline_scr
"""

RULE_SWEEP_SQL = f"""
WITH cohort AS ({LABELLED_COHORT_SQL}),
     variants AS (
        FROM unnest([0.2, 0.3, 0.5]::DOUBLE[]) a(min_rise), unnest([24, 48, 72]) b(lookback_hours),
             unnest([1.5, 2.0, 3.0]::DOUBLE[]) c(min_ratio), unnest([2, 7]) d(followup_days)),
     followup AS (
        SELECT s.stay_id, s.intime, s.baseline_scr, s.aki_outcome, e.charttime, e.valuenum
        FROM cohort s JOIN ({_READINGS}) e
          ON e.subject_id = s.subject_id AND e.charttime BETWEEN s.intime AND s.intime + INTERVAL 7 DAY),
     positives AS (
        SELECT DISTINCT v.*, r.stay_id, r.aki_outcome
        FROM followup r JOIN followup past ON past.stay_id = r.stay_id AND past.charttime <= r.charttime, variants v
        WHERE r.charttime <= r.intime + to_days(followup_days)
          AND past.charttime >= r.charttime - to_hours(lookback_hours)
          AND (r.valuenum - past.valuenum >= min_rise OR r.valuenum / r.baseline_scr >= min_ratio))
SELECT min_rise, lookback_hours, min_ratio, followup_days, (SELECT count(*) FROM cohort) AS n_patients,
       count(stay_id) AS n_positive, count(*) FILTER (aki_outcome = 0) AS n_gained,
       (SELECT count(*) FROM cohort WHERE aki_outcome = 1) - count(*) FILTER (aki_outcome = 1) AS n_lost
FROM variants LEFT JOIN positives USING (min_rise, lookback_hours, min_ratio, followup_days)
GROUP BY min_rise, lookback_hours, min_ratio, followup_days
"""

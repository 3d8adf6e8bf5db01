"""DuckDB reference queries for the expected output of streaming jobs after a full backfill."""

from wardrisk.plans.injury_sql import HOSPITAL_ONSETS_SQL
from wardrisk.plans.score_log_sql import CONFUSION_COLUMNS, RATE_COLUMNS
from wardrisk.plans.study_sql import measurement_sql, measurement_columns
from wardrisk.studies.pancreatitis import STUDY, VITALS

INGESTED_LABS_SQL = """
SELECT itemid,
       CASE WHEN itemid IS NULL THEN 'no_item' WHEN charttime IS NULL THEN 'no_time'
            WHEN NOT isnan(valuenum) THEN 'accepted' ELSE 'no_value' END AS status,
       count(DISTINCT labevent_id) AS n_events,
       count(DISTINCT labevent_id) FILTER (storetime > charttime + INTERVAL 24 HOUR) AS n_late,
       max(charttime) AS last_charttime
FROM labevents GROUP BY itemid, status
"""

INJURY_ALERTS_SQL = f"SELECT stay_id, subject_id, onset_time, baseline_scr, peak_scr FROM ({HOSPITAL_ONSETS_SQL})"

RUNNING_VITALS_SQL = f"""
SELECT * FROM (
    SELECT stay_id, {" + ".join(measurement_sql(vital, STUDY.feature_window, "count") for vital in VITALS)} AS n_values,
           {measurement_columns(VITALS, STUDY.feature_window)}
    FROM icustays s)
WHERE n_values > 0
"""

MONTHLY_METRICS_SQL = f"""
SELECT model, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_scored,
       {CONFUSION_COLUMNS}, {RATE_COLUMNS}
FROM risk_scores WHERE scored_at IS NOT NULL GROUP BY model, month_start
"""

"""DuckDB reference query for the survival model's input."""

from wardrisk.plans.study_sql import COHORT_SQL, flag_columns, reading_evidence_sql
from wardrisk.studies.pancreatitis import COMORBIDITIES, KIDNEY_INJURY

SURVIVAL_TIMES_SQL = f"""
WITH ends AS (
    SELECT stay_id, min(charttime) FILTER (rise_fired OR ratio_fired) AS onset_time, max(charttime) AS last_time
    FROM ({reading_evidence_sql(COHORT_SQL, KIDNEY_INJURY)}) GROUP BY stay_id)
SELECT date_diff('microsecond', intime, coalesce(onset_time, last_time)) AS time, onset_time IS NOT NULL AS event,
       admission_age / 10 AS age_decades, {flag_columns(COMORBIDITIES)}
FROM ({COHORT_SQL}) s JOIN ends USING (stay_id)
"""

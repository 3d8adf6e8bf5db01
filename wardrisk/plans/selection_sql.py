"""DuckDB SQL for the cohort selection reports."""

from dataclasses import replace

from wardrisk.plans.study_sql import (
    COHORT_SQL,
    LABELLED_COHORT_SQL,
    first_stays_sql,
    diagnosis_predicate,
    with_baseline_sql,
    with_label_sql,
)
from wardrisk.studies.pancreatitis import COMORBIDITIES, KIDNEY_INJURY, STUDY

STAY_ELIGIBILITY_SQL = f"""
SELECT s.stay_id, s.subject_id, (year(s.intime) - p.anchor_year + p.anchor_age)::INT AS admission_age,
       date_diff('microsecond', s.intime, s.outtime) / 3600e6 AS stay_hours,
       CASE WHEN s.hadm_id NOT IN (SELECT hadm_id FROM diagnoses_icd d WHERE {diagnosis_predicate(STUDY.inclusion)})
                THEN 'no_pancreatitis'
            WHEN p.subject_id IS NULL THEN 'unknown_patient'
            WHEN s.subject_id IN (SELECT subject_id FROM diagnoses_icd d WHERE {diagnosis_predicate(STUDY.exclusion)})
                THEN 'kidney_disease'
            WHEN admission_age IS NULL OR admission_age < 18 THEN 'not_adult'
            WHEN stay_hours IS NULL OR stay_hours < 24 THEN 'short_stay'
            WHEN s.stay_id IN (SELECT stay_id FROM ({COHORT_SQL})) THEN 'selected'
            ELSE 'later_stay' END AS verdict
FROM icustays s LEFT JOIN patients p ON p.subject_id = s.subject_id
"""

ATTRITION_SQL = f"""
WITH steps(step, criterion, removes) AS (VALUES
        (0, 'all_stays', NULL), (1, 'pancreatitis', 'no_pancreatitis'), (2, 'known_patient', 'unknown_patient'),
        (3, 'no_kidney_disease', 'kidney_disease'), (4, 'adult', 'not_adult'), (5, 'full_day', 'short_stay'),
        (6, 'first_stay', 'later_stay')),
     stays AS (
        SELECT subject_id, coalesce(step, 7) AS removed_at
        FROM ({STAY_ELIGIBILITY_SQL}) LEFT JOIN steps ON verdict = removes)
SELECT step, criterion,
       (SELECT count(*) FROM stays WHERE removed_at > step) AS n_stays,
       (SELECT count(DISTINCT subject_id) FROM stays WHERE removed_at > step) AS n_patients,
       (SELECT count(*) FROM stays WHERE removed_at = step) AS n_removed
FROM steps
"""

_COHORT_MEMBERS = " UNION ALL ".join(
    f"SELECT '{code_set.name}' AS condition_name, * FROM ({first_stays_sql(replace(STUDY, inclusion=code_set))})"
    for code_set in COMORBIDITIES
)

CONDITION_COHORTS_SQL = f"""
SELECT m.condition_name, m.subject_id, m.stay_id, m.admission_age, l.baseline_scr, l.aki_outcome
FROM ({_COHORT_MEMBERS}) m
JOIN ({with_label_sql(with_baseline_sql("FROM icustays", KIDNEY_INJURY), KIDNEY_INJURY)}) l ON l.stay_id = m.stay_id
"""

INCIDENCE_SQL = f"""
WITH memberships AS (
    SELECT s.aki_outcome,
           unnest(['all', 'gender', 'race', 'insurance', 'admission_type', 'age_decade', 'year']) AS dimension,
           unnest(['all', p.gender, a.race, a.insurance, a.admission_type,
                   (s.admission_age // 10 * 10)::VARCHAR, year(s.intime)::VARCHAR]) AS group_value
    FROM ({LABELLED_COHORT_SQL}) s
    JOIN patients p ON p.subject_id = s.subject_id JOIN admissions a ON a.hadm_id = s.hadm_id)
SELECT dimension, group_value, count(*) AS n_patients, sum(aki_outcome)::BIGINT AS n_positive,
       n_positive / n_patients AS incidence
FROM memberships GROUP BY dimension, group_value
"""

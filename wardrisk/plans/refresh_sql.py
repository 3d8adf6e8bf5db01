"""DuckDB SQL for the expected results of the incremental refreshes. Both snapshots are fully recomputed."""

from wardrisk.plans.study_sql import (
    COHORT_SQL,
    LABELLED_COHORT_SQL,
    first_stays_sql,
    with_baseline_sql,
    with_label_sql,
)
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, STUDY

_DISCHARGED_BEFORE_CUTOFF = "hadm_id IN (SELECT hadm_id FROM admissions WHERE dischtime < TIMESTAMP '2154-01-01')"
_OLD_COHORT = first_stays_sql(
    STUDY,
    f"(FROM icustays WHERE {_DISCHARGED_BEFORE_CUTOFF})",
    f"(FROM diagnoses_icd WHERE {_DISCHARGED_BEFORE_CUTOFF})",
)

COHORT_CHANGES_SQL = f"""
SELECT subject_id, earlier.stay_id AS old_stay_id, later.stay_id, later.baseline_scr,
       CASE WHEN earlier.stay_id = later.stay_id THEN 'unchanged' WHEN earlier.stay_id <> later.stay_id THEN 'updated'
            WHEN later.stay_id IS NULL THEN 'deleted' ELSE 'inserted' END AS change
FROM ({_OLD_COHORT}) earlier FULL JOIN ({COHORT_SQL}) later USING (subject_id)
"""

_ON_TIME_LABS = "(FROM labevents WHERE storetime <= charttime + INTERVAL 24 HOUR)"
_OLD_LABELS = with_label_sql(
    with_baseline_sql(first_stays_sql(STUDY), KIDNEY_INJURY, _ON_TIME_LABS),
    KIDNEY_INJURY,
    _ON_TIME_LABS,
)

LABEL_CHANGES_SQL = f"""
SELECT subject_id, later.stay_id, earlier.baseline_scr AS old_baseline_scr, later.baseline_scr,
       earlier.aki_outcome AS old_outcome, later.aki_outcome,
       earlier.baseline_scr IS DISTINCT FROM later.baseline_scr OR earlier.aki_outcome <> later.aki_outcome AS changed
FROM ({_OLD_LABELS}) earlier JOIN ({LABELLED_COHORT_SQL}) later USING (subject_id)
"""

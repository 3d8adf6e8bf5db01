"""DuckDB reference queries for the preprocessing steps that can be expressed in SQL."""

from wardrisk.plans.profiles_sql import NUMERIC_CELLS_SQL
from wardrisk.studies.definition import ATTRIBUTES

_FEATURES = "COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, aki_outcome))"
_CATEGORY_CODE_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::INT AS {name}"
    for name in ATTRIBUTES
)

CATEGORY_CODES_SQL = f"SELECT stay_id, {_CATEGORY_CODE_COLUMNS} FROM feature_extract"

MEAN_FILLED_CELLS_SQL = f"""
WITH cells AS ({NUMERIC_CELLS_SQL}),
     kept AS (SELECT feature, avg(value) AS mean FROM cells GROUP BY feature HAVING 5 * count(value) >= 4 * count(*))
SELECT stay_id, feature, mean AS value FROM cells JOIN kept USING (feature) WHERE cells.value IS NULL
"""

STANDARDIZED_CASES_SQL = f"""
SELECT stay_id, aki_outcome,
       CASE WHEN min({_FEATURES}) OVER () = max({_FEATURES}) OVER () THEN 0
            ELSE ({_FEATURES} - avg({_FEATURES}) OVER ()) / stddev_pop({_FEATURES}) OVER () END
FROM model_cases
"""

FOLDS_SQL = """
WITH dealt AS (
        SELECT stay_id, aki_outcome, (row_number() OVER (ORDER BY aki_outcome, subject_id) - 1) % 5 AS card,
               row_number() OVER (PARTITION BY aki_outcome ORDER BY subject_id) AS place
        FROM model_cases),
     runs AS (
        SELECT aki_outcome, card::INT AS fold, row_number() OVER (PARTITION BY aki_outcome ORDER BY card) AS place
        FROM dealt)
SELECT stay_id, aki_outcome, fold FROM dealt JOIN runs USING (aki_outcome, place)
"""

"""DuckDB reference queries for the feature profiling jobs."""

from wardrisk.studies.definition import ATTRIBUTES

# Unpivot the extract's numeric columns, including the label, to one row per value. NaN is converted to null.
NUMERIC_CELLS_SQL = f"""
SELECT stay_id, label AS aki_outcome, feature, if(isnan(value), NULL, value) AS value
FROM (SELECT stay_id, aki_outcome AS label,
             COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, {", ".join(ATTRIBUTES)}))::DOUBLE
      FROM feature_extract)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (stay_id, label))))
"""

MISSING_RATES_SQL = f"""
WITH cells AS (
    SELECT feature, false AS is_text, value IS NULL AS missing FROM ({NUMERIC_CELLS_SQL}) WHERE feature <> 'aki_outcome'
    UNION ALL
    SELECT unnest({list(ATTRIBUTES)}), true, unnest([{", ".join(ATTRIBUTES)}]) IS NULL FROM feature_extract)
SELECT feature, is_text, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       n_missing / n_rows AS missing_rate, NOT is_text AND 5 * n_missing > n_rows AS dropped
FROM cells GROUP BY feature, is_text
"""

CHARACTERISTICS_SQL = f"""
SELECT feature, aki_outcome, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3
FROM ({NUMERIC_CELLS_SQL}) WHERE feature <> 'aki_outcome' GROUP BY feature, aki_outcome
"""

CORRELATIONS_SQL = f"""
WITH cells AS ({NUMERIC_CELLS_SQL}),
     pairs AS (
        SELECT a.feature AS column_a, b.feature AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM cells a JOIN cells b ON a.stay_id = b.stay_id AND a.feature < b.feature)
SELECT column_a, column_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY column_a, column_b
"""

FEATURE_DRIFT_SQL = """
WITH cells AS (
        FROM (SELECT *, 0 AS held_out FROM model_cases UNION ALL SELECT *, 1 FROM holdout_cases)
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, aki_outcome, held_out))))),
     gaps AS (
        SELECT *, sum(held_out) OVER rising / nullif(sum(held_out) OVER whole, 0)
                  - sum(1 - held_out) OVER rising / nullif(sum(1 - held_out) OVER whole, 0) AS gap
        FROM cells WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (held_out = 0) AS training_mean, avg(value) FILTER (held_out = 1) AS holdout_mean,
       max(abs(gap)) AS ks_distance
FROM gaps GROUP BY feature
"""

"""DuckDB SQL for the two closed-form models: k-nearest neighbors (by brute-force search) and naive Bayes."""


def _unpivot_features_sql(table: str) -> str:
    return f"""
    SELECT stay_id, aki_outcome, feature, value FROM {table}
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, aki_outcome))))"""


_STANDARDIZED = f"""
scaling AS (
    SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), NULL) AS deviation
    FROM ({_unpivot_features_sql("model_cases")}) GROUP BY feature),
training AS (
    SELECT stay_id, aki_outcome, feature, coalesce((value - mean) / deviation, 0) AS z
    FROM ({_unpivot_features_sql("model_cases")}) JOIN scaling USING (feature)),
holdout AS (
    SELECT stay_id, aki_outcome AS label, feature, coalesce((value - mean) / deviation, 0) AS z
    FROM ({_unpivot_features_sql("holdout_cases")}) JOIN scaling USING (feature))
"""

NEIGHBOR_VOTES_SQL = f"""
WITH {_STANDARDIZED},
     members AS (SELECT stay_id, aki_outcome, list(z ORDER BY feature) AS point FROM training GROUP BY ALL),
     queries AS (SELECT stay_id, label, list(z ORDER BY feature) AS point FROM holdout GROUP BY ALL),
     nearest AS (
        SELECT q.stay_id, q.label, m.aki_outcome, list_distance(q.point, m.point) AS distance FROM queries q, members m
        QUALIFY row_number() OVER (PARTITION BY q.stay_id ORDER BY distance, m.stay_id) <= 5)
SELECT stay_id, label, avg(aki_outcome) AS probability, (probability > 0.5)::INT AS prediction,
       max(distance) AS fifth_distance
FROM nearest GROUP BY stay_id, label
"""

BAYES_POSTERIORS_SQL = f"""
WITH {_STANDARDIZED},
     smoothing AS (
        SELECT 1e-9 * max(variance) AS added FROM (SELECT var_pop(z) AS variance FROM training GROUP BY feature)),
     classes AS (
        SELECT aki_outcome, feature, count(*) AS n, avg(z) AS mean, var_pop(z) + any_value(added) AS variance
        FROM training, smoothing GROUP BY aki_outcome, feature),
     evidence AS (
        SELECT stay_id, label, aki_outcome, ln(n) - sum(ln(variance) + (z - mean) ** 2 / variance) / 2 AS log_joint
        FROM holdout JOIN classes USING (feature) GROUP BY stay_id, label, aki_outcome, n),
     weights AS (SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY stay_id)) AS weight FROM evidence)
SELECT stay_id, label, sum(weight * aki_outcome) / sum(weight) AS probability, (probability > 0.5)::INT AS prediction
FROM weights GROUP BY stay_id, label
"""

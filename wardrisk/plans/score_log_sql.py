"""The score log reports in DuckDB SQL. Areas come from mid-ranks, where the jobs use running totals."""

_VALID_SCORES = "(FROM risk_scores WHERE label IS NOT NULL AND NOT isnan(probability))"

CONFUSION_COLUMNS = """
count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""
RATE_COLUMNS = """
coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
"""
_PREDICTIVE_VALUES = "coalesce(tp / nullif(tp + fp, 0), 0) AS ppv, coalesce(tn / nullif(tn + fn, 0), 0) AS npv"

_RANK_SUM_AUC = """
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
"""


def _mid_rank(groups: str) -> str:
    tied = f"count(*) OVER (PARTITION BY {groups}, probability)"
    return (
        f"(rank() OVER (PARTITION BY {groups} ORDER BY probability) + ({tied} - 1) / 2)"
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT model, {CONFUSION_COLUMNS}, (tp + tn) / count(*) AS accuracy, {RATE_COLUMNS}, {_PREDICTIVE_VALUES}
FROM risk_scores WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model
"""

CUTOFF_METRICS_SQL = f"""
SELECT model, cutoff_percent, {CONFUSION_COLUMNS}, {RATE_COLUMNS}, {_PREDICTIVE_VALUES}
FROM (SELECT model, cutoff::INT AS cutoff_percent, label, (probability > cutoff / 100)::INT AS prediction
      FROM {_VALID_SCORES}, range(101) r(cutoff))
GROUP BY model, cutoff_percent
"""

ROC_POINTS_SQL = f"""
WITH points AS (
        SELECT DISTINCT model, probability AS threshold,
               (sum(1 - label) OVER falling)::BIGINT AS fp, (sum(label) OVER falling)::BIGINT AS tp,
               sum(1 - label) OVER whole AS negatives, sum(label) OVER whole AS positives
        FROM {_VALID_SCORES} WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY probability DESC)),
     corners AS (
        SELECT * FROM points WHERE negatives > 0 AND positives > 0
        WINDOW w AS (PARTITION BY model ORDER BY threshold DESC)
        QUALIFY coalesce(lead(fp) OVER w + lag(fp) OVER w <> 2 * fp
                         OR lead(tp) OVER w + lag(tp) OVER w <> 2 * tp, true))
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point, threshold, fp, tp,
       fp / negatives AS fpr, tp / positives AS tpr
FROM corners
UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0, 0, 0 FROM corners
"""

AUC_RANKING_SQL = f"""
WITH areas AS (
    SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative, {_RANK_SUM_AUC}
    FROM (SELECT *, {_mid_rank("model")} AS mid_rank FROM {_VALID_SCORES}) GROUP BY model)
SELECT *, (row_number() OVER (ORDER BY auc DESC NULLS LAST, model))::INT AS rank,
       rank = 1 AND auc IS NOT NULL AS is_best
FROM areas
"""

AUC_INTERVALS_SQL = f"""
WITH placements AS (
        SELECT model, label, ({_mid_rank("model")} - {_mid_rank("model, label")})
               / nullif(count(*) OVER (PARTITION BY model) - count(*) OVER (PARTITION BY model, label), 0)
               AS share_below
        FROM {_VALID_SCORES}),
     estimates AS (
        SELECT model, avg(share_below) FILTER (label = 1) AS auc,
               sqrt(var_samp(share_below) FILTER (label = 1) / sum(label)
                    + var_samp(share_below) FILTER (label = 0) / sum(1 - label)) AS std_error
        FROM placements GROUP BY model HAVING sum(label) >= 2 AND sum(1 - label) >= 2)
SELECT *, greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high FROM estimates
"""

AUC_DIFFERENCES_SQL = f"""
WITH latest AS (
        FROM {_VALID_SCORES} QUALIFY 1 = row_number() OVER (
            PARTITION BY model, stay_id ORDER BY scored_at DESC NULLS LAST, probability DESC, label DESC)),
     sides AS (
        SELECT a.model, stay_id, label, unnest([1, -1]) AS side, unnest([a.probability, b.probability]) AS probability
        FROM latest a JOIN latest b USING (stay_id, label) WHERE b.model = 'ward_glm'),
     placements AS (
        SELECT *, ({_mid_rank("model, side")} - {_mid_rank("model, side, label")}) / nullif(
            count(*) OVER (PARTITION BY model, side) - count(*) OVER (PARTITION BY model, side, label), 0) AS below
        FROM sides),
     stays AS (
        SELECT model, label, max(below) FILTER (side = 1) AS own, sum(side * below) AS gap
        FROM placements GROUP BY model, stay_id, label),
     compared AS (
        SELECT model, avg(own) FILTER (label = 1) AS auc,
               avg(own - gap) FILTER (label = 1) AS champion_auc, avg(gap) FILTER (label = 1) AS difference,
               sqrt(var_samp(gap) FILTER (label = 1) / sum(label)
                    + var_samp(gap) FILTER (label = 0) / sum(1 - label)) AS std_error,
               abs(difference) > 1.96 * std_error AS significant
        FROM stays GROUP BY model HAVING sum(label) >= 2 AND sum(1 - label) >= 2),
     counts AS (
        SELECT m.model, count(*) FILTER (a.label = b.label) AS n_stays,
               count(*) FILTER (a.label <> b.label) AS n_conflicts
        FROM (SELECT DISTINCT model FROM risk_scores) m LEFT JOIN latest a ON a.model = m.model
        LEFT JOIN latest b ON b.stay_id = a.stay_id AND b.model = 'ward_glm' GROUP BY m.model)
FROM counts LEFT JOIN compared USING (model)
"""

RELIABILITY_SQL = f"""
SELECT model, bin::INT AS bin, count(*) AS n_rows, avg(probability) AS mean_probability, avg(label) AS observed_rate,
       avg((probability - label) ** 2) AS brier_score
FROM {_VALID_SCORES} JOIN range(10) r(bin) ON 10 * probability >= bin AND (10 * probability < bin + 1 OR bin = 9)
GROUP BY model, bin
"""

SOFT_VOTES_SQL = """
WITH latest AS (
    SELECT stay_id, model, max(label) AS label,
           first(probability ORDER BY scored_at DESC NULLS LAST, probability DESC) AS p
    FROM risk_scores WHERE NOT isnan(probability) GROUP BY stay_id, model)
SELECT stay_id, greatest(a.label, b.label, c.label) AS label, (a.p + b.p + c.p) / 3 AS probability,
       (probability > 0.5)::INT AS prediction
FROM latest a JOIN latest b USING (stay_id) JOIN latest c USING (stay_id)
WHERE a.model = 'ward_glm' AND b.model = 'ward_gbm' AND c.model = 'ward_boost'
"""

SUBGROUP_METRICS_SQL = f"""
WITH memberships AS (
    SELECT model, label, probability, prediction,
           unnest(['gender', 'race', 'insurance', 'admission_type']) AS dimension,
           unnest([gender, race, insurance, admission_type]) AS group_value
    FROM {_VALID_SCORES} JOIN feature_extract USING (stay_id) WHERE prediction IS NOT NULL)
SELECT model, dimension, group_value, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       coalesce(avg(prediction) FILTER (label = 1), 0) AS sensitivity,
       coalesce(avg(1 - prediction) FILTER (label = 0), 0) AS specificity, {_RANK_SUM_AUC}
FROM (SELECT *, {_mid_rank("model, dimension, group_value")} AS mid_rank FROM memberships)
GROUP BY model, dimension, group_value
"""

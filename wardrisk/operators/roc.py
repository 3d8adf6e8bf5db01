"""Compute exact ROC curves and AUC for many models in one pass.

Rows are pre-aggregated per distinct probability, which collapses ties and duplicates before the shuffle. Cumulative
counts are then computed in descending order over balanced range partitions, so skew between models is not a problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
)

from wardrisk.functions.sql_text import literal
from wardrisk.operators.metrics import (
    CONFUSION_CELLS,
    add_ratios,
    confusion_counts,
    filter_valid_scores,
)
from wardrisk.operators.ordered import OrderedGroups
from wardrisk.workspace import materialize

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Compute n_positive, n_negative and auc per group. Ties count as 0.5; auc is null if a class is missing."""
    return (
        _counts_by_threshold(scored, group_cols)
        .rows.groupBy(*group_cols)
        .agg(*_auc_aggregates())
    )


def evaluate_scores(
    scored: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute ``roc_auc``, confusion counts and derived ratios over rows with a valid score and a prediction."""
    thresholds = _counts_by_threshold(
        scored.dropna(subset=["prediction"]), group_cols, *confusion_counts()
    ).rows
    return add_ratios(
        thresholds.groupBy(*group_cols).agg(
            *_auc_aggregates(), *(F.sum(name).alias(name) for name in CONFUSION_CELLS)
        )
    )


def roc_curve(
    scored: DataFrame,
    group_cols: Sequence[str] = ("model",),
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return the ROC curve as (point, threshold, fp, tp, fpr, tpr) for each group that has both classes.

    Curves start at the origin. ``drop_intermediate`` omits points whose fp and tp increments equal the next point's.
    """
    points = _counts_by_threshold(scored, group_cols, lit(1).alias("points"))
    should_keep = expr("total_positives > 0 AND total_negatives > 0")
    if drop_intermediate:
        points = points.lead("positives", "negatives")
        is_first = "running_positives + running_negatives = positives + negatives"
        should_keep &= expr(
            f"{is_first} OR NOT (positives <=> next_positives AND negatives <=> next_negatives)"
        )
    numbered = points.where(should_keep).accumulate("points").rows
    point = "struct(running_points AS point, probability, running_negatives AS fp, running_positives AS tp)"
    origin = "struct(0L AS point, double(NULL) AS probability, 0L AS fp, 0L AS tp)"
    curve = numbered.selectExpr(
        "*",
        f"inline(if(running_points = 1, array({origin}, {point}), array({point}))) AS (point, threshold, fp, tp)",
    )
    rates = ["fp / total_negatives AS fpr", "tp / total_positives AS tpr"]
    return curve.selectExpr(*group_cols, "point", "threshold", "fp", "tp", *rates)


def auc_confidence(
    scored: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute auc, its std_error and a 95% confidence interval per group (DeLong et al., 1988).

    Groups with fewer than two rows of either class are omitted.
    """
    placements = _delong_placements(scored, group_cols)

    def variance_of_mean(count_col: str) -> Column:
        count = F.sum(count_col)
        placement = col(f"of_{count_col}")
        mean = F.sum(col(count_col) * placement) / count
        return greatest(
            F.sum(col(count_col) * placement * placement) / count - mean * mean,
            lit(0.0),
        ) / (count - 1)

    std_error = sqrt(variance_of_mean("positives") + variance_of_mean("negatives"))
    estimates = placements.groupBy(*group_cols).agg(
        *_auc_aggregates(), std_error.alias("std_error")
    )
    margin_of_error = Z_95 * col("std_error")
    return estimates.select(
        *group_cols,
        "auc",
        "std_error",
        greatest(col("auc") - margin_of_error, lit(0.0)).alias("auc_low"),
        least(col("auc") + margin_of_error, lit(1.0)).alias("auc_high"),
    )


def auc_differences(score_log: DataFrame, champion: str) -> DataFrame:
    """Compare each logged model with the champion using a paired DeLong test on the stays that both scored.

    Returns auc, champion_auc, their difference and its std_error, using each model's latest score per stay. n_stays
    counts the stays with matching labels; n_conflicts counts those with conflicting labels, which are excluded. The
    test needs at least two matching stays of each class, otherwise the metrics are null. Errors on the same stays
    are correlated, so the paired test detects differences that two separate confidence intervals would miss.
    """
    latest_score = F.max(struct("scored_at", "probability", "label")).alias("newest")
    scores = (
        filter_valid_scores(score_log)
        .groupBy("model", "stay_id")
        .agg(latest_score)
        .select("model", "stay_id", "newest.*")
    )
    champion_scores = scores.where(col("model") == champion)
    renamed = champion_scores.selectExpr(
        "stay_id", "label AS champions_label", "probability AS champions"
    )
    joined = materialize(scores.join(renamed, "stay_id"))
    counts = joined.groupBy("model").agg(
        expr("count_if(label = champions_label) AS n_stays"),
        expr("count_if(label != champions_label) AS n_conflicts"),
    )
    pairs = joined.where("label = champions_label")
    unpivoted = pairs.selectExpr(
        "model",
        "stay_id",
        "label",
        "posexplode(array(probability, champions)) AS (side, probability)",
    )

    placements = unpivoted.join(
        _delong_placements(unpivoted, ["model", "side"]),
        ["model", "side", "probability"],
    )
    stay_placements = placements.groupBy("model", "stay_id", "label").agg(
        expr(
            "max(if(label = 1, of_positives, of_negatives)) FILTER (WHERE side = 0) AS own"
        ),
        expr(
            "max(if(label = 1, of_positives, of_negatives)) FILTER (WHERE side = 1) AS champions"
        ),
    )
    variances = [
        f"var_samp(own - champions) FILTER (WHERE label = {y}) / count_if(label = {y})"
        for y in (0, 1)
    ]
    comparison = stay_placements.groupBy("model").agg(
        expr("avg(own) FILTER (WHERE label = 1) AS auc"),
        expr("avg(champions) FILTER (WHERE label = 1) AS champion_auc"),
        expr("avg(own - champions) FILTER (WHERE label = 1) AS difference"),
        expr(f"sqrt({' + '.join(variances)}) AS std_error"),
    )
    models = (
        score_log.select("model")
        .distinct()
        .join(counts, "model", "left")
        .fillna(0)
        .join(comparison, "model", "left")
    )
    return models.withColumn(
        "significant", F.abs("difference") > Z_95 * col("std_error")
    )


def estimate_auc(
    scored: DataFrame, group_cols: Sequence[str] = ("model",), max_error: float = 0.005
) -> DataFrame:
    """Compute exact class counts and an approximate AUC (auc_estimate) per group, in one scan without a full sort.

    Each class is approximated by ``n_quantiles`` evenly spaced quantiles from a mergeable sketch. The error in its CDF
    is at most 1 / (2 * n_quantiles) plus the sketch's rank error, and the AUC error is at most the sum over both
    classes. The bound is rank-based, so it also holds for tied or clustered probabilities. ``n_quantiles`` is chosen
    to keep it at half of ``max_error``.
    """
    n_quantiles = round(3 / max_error)
    quantile_levels = ", ".join(
        literal((i + 0.5) / n_quantiles) for i in range(n_quantiles)
    )
    quantiles = expr(
        f"percentile_approx(probability, array({quantile_levels}), {4 * n_quantiles}) AS points"
    )
    class_quantiles = (
        filter_valid_scores(scored)
        .groupBy(*group_cols, "label")
        .agg(F.count("*").alias("rows"), quantiles)
    )
    points = (
        class_quantiles.select(
            *group_cols, "label", "rows", explode("points").alias("probability")
        )
        .groupBy(*group_cols, "probability")
        .agg(
            *_class_count_aggregates(),
            expr("max(if(label = 1, rows, 0)) AS n_positive"),
            expr("max(if(label = 0, rows, 0)) AS n_negative"),
        )
    )
    positives_above = (
        F.sum("positives").over(
            Window.partitionBy(*group_cols).orderBy(desc("probability"))
        )
        - col("positives") / 2
    )
    return (
        points.withColumn("won", col("negatives") * positives_above)
        .groupBy(*group_cols)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            try_divide(F.sum("won"), F.sum("positives") * F.sum("negatives")).alias(
                "auc_estimate"
            ),
        )
    )


def _class_count_aggregates() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _counts_by_threshold(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggregates: Column
) -> OrderedGroups:
    """Count positives and negatives per group and probability, in descending order, with running and group totals."""
    counts = (
        filter_valid_scores(scored)
        .groupBy(*group_cols, "probability")
        .agg(*_class_count_aggregates(), *extra_aggregates)
    )
    descending = OrderedGroups.of(
        counts.withColumn("falling", -col("probability")), group_cols, ["falling"]
    )
    return descending.accumulate("positives", "negatives")


def _delong_placements(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the DeLong placement values of a positive and a negative at each threshold.

    A placement value is the fraction of the opposite class that a row is correctly ranked against.
    """
    thresholds = _counts_by_threshold(scored, group_cols).rows.where(
        "total_positives >= 2 AND total_negatives >= 2"
    )
    return thresholds.selectExpr(
        "*",
        "1 - (running_negatives - negatives / 2) / total_negatives AS of_positives",
        "(running_positives - positives / 2) / total_positives AS of_negatives",
    )


def _auc_aggregates() -> list[Column]:
    """Build the n_positive, n_negative and auc aggregates.

    Pair counts use decimals because they can overflow 64 bits and must be exact for equal AUCs to compare equal.
    """
    twice_u_statistic = "sum(negatives::decimal(18, 0) * (2 * running_positives - positives)::decimal(18, 0))"
    return [
        expr("sum(positives) AS n_positive"),
        expr("sum(negatives) AS n_negative"),
        expr(
            f"try_divide(double({twice_u_statistic}), 2D * sum(positives) * sum(negatives)) AS auc"
        ),
    ]

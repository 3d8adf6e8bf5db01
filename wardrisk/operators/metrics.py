"""Confusion matrix counts and the classification metrics derived from them.

A *scored* DataFrame has label, probability and prediction columns. The prediction is stored separately because a
margin classifier's prediction may disagree with its probability. Rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    least,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from wardrisk.functions.numbers import indicator, safe_ratio

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(weight: str = "1") -> list[Column]:
    """Build the tn, fp, fn and tp aggregates. Rows with a null label or prediction are not counted."""
    return [
        expr(
            f"sum(if(label = {label} AND prediction = {prediction}, {weight}, 0)) AS {name}"
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def add_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, sensitivity, specificity, ppv and npv. A ratio with a zero denominator is 0."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "accuracy": safe_ratio(tp + tn, tn + fp + fn + tp),
            "sensitivity": safe_ratio(tp, tp + fn),
            "specificity": safe_ratio(tn, tn + fp),
            "ppv": safe_ratio(tp, tp + fp),
            "npv": safe_ratio(tn, tn + fn),
        }
    )


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Drop rows with a missing label or probability."""
    return scored.dropna(subset=["label", "probability"])


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute confusion counts and ratios per group."""
    return add_ratios(
        scored.dropna(subset=["label", "prediction"])
        .groupBy(*by)
        .agg(*confusion_counts())
    )


def metrics_by_cutoff(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute confusion counts and ratios per group and cutoff_percent.

    A row is predicted positive if its probability is strictly above the cutoff. Rows are pre-aggregated by the number
    of cutoffs they exceed, so only the counts are exploded for each cutoff.
    """
    nearest_percent = rint(col("probability") * 100)
    n_exceeded = nearest_percent.cast("int") + indicator(
        col("probability") > nearest_percent / 100
    )
    counts = (
        filter_valid_scores(scored)
        .groupBy(*by, "label", n_exceeded.alias("exceeded"))
        .count()
    )
    predictions = counts.withColumn(
        "cutoff_percent", expr("explode(sequence(0, 100))")
    ).withColumn("prediction", indicator(col("cutoff_percent") < col("exceeded")))
    return add_ratios(
        predictions.groupBy(*by, "cutoff_percent").agg(
            *confusion_counts(weight="count")
        )
    )


def reliability(
    scored: DataFrame, by: Sequence[str] = ("model",), n_bins: int = 10
) -> DataFrame:
    """Compute n_rows, mean_probability, observed_rate and brier_score per group and equal-width probability bin."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    bins = filter_valid_scores(scored).groupBy(*by, bin_index.alias("bin"))
    return bins.agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("observed_rate"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    )


def rank_models(metrics: DataFrame, by: str = "auc") -> DataFrame:
    """Add a 1-based ``rank`` to a table with one row per model: metric descending, nulls last, ties by model name."""
    return metrics.withColumn(
        "rank", row_number().over(Window.orderBy(desc_nulls_last(by), "model"))
    )


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly above 0.5, or 0 if it is at or below."""
    return (probability > 0.5).cast("int")


def mean_probability(probabilities: Sequence[Column]) -> Column:
    """Return the soft vote: the unweighted mean of the probabilities, summed in the given order."""
    return sum(probabilities[1:], probabilities[0]) / len(probabilities)


def soft_vote_from_log(prediction_log: DataFrame, members: Sequence[str]) -> DataFrame:
    """Compute a soft vote for each stay scored by all ensemble members, using each member's latest probability."""
    member_scores = prediction_log.where(col("model").isin(*members)).dropna(
        subset=["probability"]
    )
    latest_probabilities = [
        F.max(when(col("model") == member, struct("scored_at", "probability")))[
            "probability"
        ]
        for member in members
    ]
    votes = member_scores.groupBy("stay_id").agg(
        F.max("label").alias("label"),
        mean_probability(latest_probabilities).alias("probability"),
    )
    return votes.where("probability IS NOT NULL").withColumn(
        "prediction", predicted_class(col("probability"))
    )

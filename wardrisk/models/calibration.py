"""Platt scaling: calibrate margins to probabilities with a fitted sigmoid (Platt, 1999)."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from wardrisk.functions.numbers import sigmoid
from wardrisk.models.numerics import newton_minimize
from wardrisk.sources.tables import create_small_table
from wardrisk.workspace import materialize, release

# Number of models fitted together, which bounds the size of the broadcast parameter table.
MODELS_PER_BATCH = 10_000

SIGMOID_SCHEMA = (
    "model string, n_positive bigint, n_negative bigint, slope double, intercept double"
)


def fit_sigmoids(margins: DataFrame) -> DataFrame:
    """Fit a sigmoid per model from (model, label, margin) rows and return n_positive, n_negative, slope and intercept.

    The fit minimises cross-entropy against smoothed targets, so separable margins still have a finite
    solution. The slope is 0 if a model's margins, or its labels, are all equal.
    """
    valid_df = materialize(margins.select("model", "label", "margin").dropna())
    stats_df = valid_df.groupBy("model").agg(
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
        expr("avg(margin) AS centre"),
        expr(
            "if(min(margin) < max(margin) AND min(label) < max(label), 1 / stddev_pop(margin), 0D) AS scale"
        ),
    )
    stats_iter = stats_df.toLocalIterator()
    fitted_dfs = [create_small_table(margins.sparkSession, [], SIGMOID_SCHEMA)]
    while batch := list(islice(stats_iter, MODELS_PER_BATCH)):
        fitted_dfs.append(
            create_small_table(
                margins.sparkSession, _fit_batch(valid_df, batch), SIGMOID_SCHEMA
            )
        )
    release(valid_df)
    return reduce(DataFrame.union, fitted_dfs)


def calibrated_probability(
    margin: Column, slope: Column | float, intercept: Column | float
) -> Column:
    return sigmoid(margin * slope + intercept)


def _fit_batch(margins_df: DataFrame, models: Sequence[Row]) -> list[tuple]:
    """Fit a batch of sigmoids by Newton's method on standardised margins, with one grouped aggregation per pass."""

    def objective(params: np.ndarray) -> tuple[np.ndarray, ...]:
        params_df = create_small_table(
            margins_df.sparkSession,
            [(i, *model, *params[i].tolist()) for i, model in enumerate(models)],
            "at int, model string, p bigint, n bigint, centre double, scale double, slope double, intercept double",
        )
        scored_df = (
            margins_df.join(broadcast(params_df), "model")
            .withColumn("z", expr("(margin - centre) * scale"))
            .withColumn("target", expr("if(label = 1, (p + 1) / (p + 2), 1 / (n + 2))"))
            .selectExpr("*", "slope * z + intercept AS score")
            .withColumn("fitted", sigmoid(col("score")))
        )
        loss = "greatest(score, 0) + log1p(exp(-abs(score))) - target * score"
        gradient = [f"(fitted - target) * {factor}" for factor in ("z", "1")]
        hessian = [
            f"fitted * (1 - fitted) * {factor}" for factor in ("z * z", "z", "z", "1")
        ]
        sums = ", ".join(f"sum({term})" for term in [loss, *gradient, *hessian])
        totals_df = scored_df.groupBy("at").agg(expr(f"array({sums}) AS sums"))
        totals = np.array([row.sums for row in sorted(totals_df.collect())])
        return totals[:, 0], totals[:, 1:3], totals[:, 3:].reshape(-1, 2, 2)

    initial_params = np.array(
        [
            (0, np.log((model.n_positive + 1) / (model.n_negative + 1)))
            for model in models
        ]
    )
    solutions = newton_minimize(
        objective, initial_params, tolerance=1e-10, max_passes=100
    ).tolist()
    return [
        (
            name,
            n_positive,
            n_negative,
            slope * scale,
            intercept - slope * scale * centre,
        )
        for (name, n_positive, n_negative, centre, scale), (slope, intercept) in zip(
            models, solutions
        )
    ]

"""Logistic regression, and the L2-penalised linear solver that it shares with the support vector machine.

With at most a few hundred features, the full Hessian can be aggregated in one pass. Newton's method then converges in
about eight passes, whereas MLlib's quasi-Newton solvers take dozens to hundreds and are not exactly reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from wardrisk.functions.numbers import sigmoid
from wardrisk.functions.sql_text import literal, quoted, sum_of
from wardrisk.models.base import NO_FOLD, Classifier, RiskModel, TrainingSet
from wardrisk.models.numerics import expit, newton_minimize, row_slices
from wardrisk.operators.blocks import Block, Blocks, Summary
from wardrisk.sources.tables import create_small_table

# Hessians are accumulated over slices of about this many elements, to avoid copying a wide block for each fit.
HESSIAN_SLICE_CELLS = 1 << 19


@dataclass(frozen=True)
class SoftHinge:
    """The loss ``softness * log(1 + exp((target - s) / softness))``, where s is the score signed by the row's class.

    With target 0 and softness 1 it is the log loss. With target 1 it approaches the hinge loss as softness tends to 0.
    """

    target: float
    softness: float


LOG_LOSS = SoftHinge(target=0, softness=1)


def fit_linear(
    blocks: Blocks,
    loss: SoftHinge,
    c: float,
    held_out: Sequence[int],
    initial_params: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Minimise ``c`` times the summed loss plus half the squared weights, with an unpenalised intercept.

    Each row of ``initial_params`` (weights, then intercept) starts an independent fit. Fit i excludes the rows of fold
    ``held_out[i]``, and all fits share the same passes over the data.
    """
    penalty = np.append(np.ones(initial_params.shape[1] - 1), 0)

    def objective(trials: np.ndarray) -> tuple[np.ndarray, ...]:
        loss_sums = partial(
            _loss_sums, loss=loss, held_out=np.array(held_out), trials=trials
        )
        losses, gradients, hessians = blocks.total(
            loss_sums, n_bytes=trials.nbytes * len(penalty)
        ).values()
        return (
            c * losses + trials**2 @ penalty / 2,
            c * gradients + trials * penalty,
            c * hessians + np.diag(penalty),
        )

    return newton_minimize(objective, initial_params, tolerance, max_passes)


def _loss_sums(
    block: Block, loss: SoftHinge, held_out: np.ndarray, trials: np.ndarray
) -> Summary:
    x = np.column_stack([block["x"], np.ones(len(block["y"]))])
    signs = 2.0 * block["y"] - 1
    train_mask = block["fold"] != held_out[:, None]
    margin_violations = (loss.target - signs * (trials @ x.T)) / loss.softness
    gradient_weights = expit(margin_violations) * train_mask
    hessians = np.zeros((len(trials), x.shape[1], x.shape[1]))
    for hessian, curvature in zip(
        hessians, gradient_weights * (1 - gradient_weights) / loss.softness
    ):
        # Skip rows with negligible curvature: they barely affect the step, and the optimum depends only on the gradient.
        active_rows = np.flatnonzero(curvature > 1e-6 * curvature.max())
        for chunk in row_slices(len(active_rows), x.shape[1], HESSIAN_SLICE_CELLS):
            scaled = x.take(active_rows[chunk], axis=0)
            scaled *= np.sqrt(curvature[active_rows[chunk], None])
            hessian += scaled.T @ scaled
    losses = loss.softness * (np.logaddexp(0, margin_violations) * train_mask).sum(
        axis=1
    )
    return {
        "losses": losses,
        "gradients": -(gradient_weights * signs) @ x,
        "hessians": hessians,
    }


@dataclass(eq=False)
class Logistic(Classifier):
    """L2-penalised logistic regression. ``c`` is the weight of the summed log loss relative to the penalty."""

    c: float = 1.0
    max_iterations: int = 1000

    def fit_on(self, data: TrainingSet) -> RiskModel:
        return self.fit_without([NO_FOLD], data)[0]

    def fit_without(self, folds: Sequence[int], data: TrainingSet) -> list[RiskModel]:
        initial_params = np.zeros((len(folds), len(data.features) + 1))
        fits = fit_linear(
            data.blocks,
            LOG_LOSS,
            self.c,
            folds,
            initial_params,
            tolerance=1e-11,
            max_passes=self.max_iterations,
        )
        return [
            LogisticModel(data.features, params[:-1], float(params[-1]))
            for params in fits
        ]

    def weight_variances(self, model: "LogisticModel", data: TrainingSet) -> np.ndarray:
        """Return each weight's diagonal entry in the objective's inverse Hessian, computed with the intercept included."""
        params = np.append(model.weights, model.intercept)[None]
        sums = data.blocks.total(
            partial(
                _loss_sums, loss=LOG_LOSS, held_out=np.array([NO_FOLD]), trials=params
            )
        )
        hessian = self.c * sums["hessians"][0] + np.diag(
            np.append(np.ones(len(model.weights)), 0)
        )
        return np.diag(np.linalg.pinv(hessian, hermitian=True))[:-1]


@dataclass(eq=False)
class LogisticModel(RiskModel):
    """Scores with a native SQL expression, so it needs no Python worker and supports streaming DataFrames."""

    weights: np.ndarray
    intercept: float

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return (term, coefficient, odds_ratio) for each feature and for the 'intercept'."""
        terms = [
            *zip(self.features, self.weights.tolist()),
            ("intercept", self.intercept),
        ]
        coefficients = create_small_table(
            spark, terms, "term string, coefficient double"
        )
        return coefficients.withColumn("odds_ratio", exp("coefficient"))

    def _add_probability(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in zip(self.features, self.weights)
        ]
        return df.withColumn(
            "probability", sigmoid(expr(sum_of([*terms, literal(self.intercept)])))
        )

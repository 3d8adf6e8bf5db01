"""An RBF-kernel support vector machine whose training cost is linear in the number of rows.

A Nyström approximation on a fixed number of landmark rows (Williams and Seeger, 2001) turns the kernel problem into a
linear one, which is solved in the primal with a progressively less smoothed hinge loss (Chapelle, 2007).
The final model and the fold models (five by default) whose held-out margins calibrate it are fitted in the same passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardrisk.estimators import Saved
from wardrisk.models.base import NO_FOLD, Classifier, RiskModel, TrainingSet
from wardrisk.models.calibration import calibrated_probability, fit_sigmoids
from wardrisk.models.linear import SoftHinge, fit_linear
from wardrisk.models.numerics import squared_distances
from wardrisk.operators.blocks import Block, Blocks
from wardrisk.operators.sampling import assign_folds
from wardrisk.workspace import ScratchScope

# Each fit is warm-started from the previous one. The final loss exceeds the hinge loss by at most 0.03.
SOFTNESS_SCHEDULE = (1.0, 0.3, 0.1, 0.04)


@dataclass(frozen=True)
class LandmarkKernel(Saved):
    """The RBF kernel ``exp(-gamma * squared distance)`` between input rows and the landmarks."""

    landmarks: np.ndarray
    gamma: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        exponents = squared_distances(x, self.landmarks)
        exponents *= -self.gamma
        return np.exp(exponents, out=exponents)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel values to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks))
        above_cutoff = eigenvalues > 1e-10 * eigenvalues.max()
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


@dataclass(eq=False)
class KernelSVM(Classifier):
    """RBF-kernel SVM classifier. ``gamma`` defaults to 1 / (number of features * variance of all feature values)."""

    c: float = 1.0
    gamma: float | None = None
    n_landmarks: int = 256
    calibration_folds: int = 5
    seed: int = 42

    def fit_on(self, data: TrainingSet) -> RiskModel:
        kernel = LandmarkKernel(
            data.draw(self.n_landmarks, self.seed), self.gamma or _default_gamma(data)
        )
        whitening = kernel.whitening()
        held_out, (label, key) = [*range(self.calibration_folds), NO_FOLD], (
            data.roles.label,
            data.roles.key,
        )
        folds_df = assign_folds(data.df, label, key, self.calibration_folds)
        row_bytes = whitening.shape[1] * np.dtype(np.float32).itemsize
        with ScratchScope(), Blocks.of(
            folds_df, key, data.features, row_bytes, y=label, fold="fold"
        ) as embedded:
            embedded.update(
                lambda block: block
                | {"x": (kernel(block["x"]) @ whitening).astype(np.float32)}
            )
            coefs = np.zeros((len(held_out), whitening.shape[1] + 1))
            for softness in SOFTNESS_SCHEDULE:
                loss = SoftHinge(target=1, softness=softness)
                coefs = fit_linear(
                    embedded,
                    loss,
                    self.c,
                    held_out,
                    coefs,
                    tolerance=1e-3,
                    max_passes=50,
                )
            score_block = partial(_held_out_margins, machines=coefs)
            margins_df = embedded.to_frame(score_block, "label int, margin double")
            calibration = fit_sigmoids(
                margins_df.withColumn("model", lit("svm"))
            ).first()
        weights = whitening @ coefs[-1, :-1]
        bias = float(coefs[-1, -1])
        return SVMModel(
            data.features,
            kernel,
            weights,
            bias,
            calibration.slope,
            calibration.intercept,
        )


@dataclass(eq=False)
class SVMModel(RiskModel):
    """A fitted SVM, which also adds a ``margin`` column.

    The prediction follows the margin's sign, so it may disagree with the probability near the decision boundary.
    """

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def _add_probability(self, df: DataFrame) -> DataFrame:
        kernel = self.kernel
        weights = self.weights
        bias = self.bias
        scored_df = df.withColumn(
            "margin", self._score_batches(df, lambda x: kernel(x) @ weights + bias)
        )
        return scored_df.withColumn(
            "probability",
            calibrated_probability(col("margin"), self.slope, self.intercept),
        )

    def _prediction(self) -> Column:
        return (col("margin") > 0).cast("int")


def _default_gamma(data: TrainingSet) -> float:
    n_values = data.blocks.n_rows * len(data.features)
    mean = data.blocks.total(lambda block: {"sum": block["x"].sum()})["sum"] / n_values
    variance = (
        data.blocks.total(lambda block: {"sum": np.square(block["x"] - mean).sum()})[
            "sum"
        ]
        / n_values
    )
    return float(1 / (len(data.features) * variance)) if variance else 1.0


def _held_out_margins(
    block: Block, machines: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    margins = block["x"] @ machines[:, :-1].T + machines[:, -1]
    yield {
        "label": block["y"],
        "margin": margins[np.arange(len(margins)), block["fold"]],
    }

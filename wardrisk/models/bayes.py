"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single column expression."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardrisk.functions.numbers import sigmoid
from wardrisk.functions.sql_text import literal, quoted, sum_of
from wardrisk.models.base import Classifier, RiskModel, TrainingSet
from wardrisk.preprocessing.scaling import feature_moments


@dataclass(eq=False)
class GaussianBayes(Classifier):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest feature variance to every per-class variance."""

    smoothing: float = 1e-9

    def fit_on(self, data: TrainingSet) -> RiskModel:
        class_moments = feature_moments(
            data.df, data.features, col(data.roles.label).cast("int")
        )
        if len(class_moments) == 1:
            zero_moments = np.zeros((2, len(data.features)))
            return BayesModel(
                data.features,
                math.inf if 1 in class_moments else -math.inf,
                zero_moments,
                zero_moments,
            )
        negative = class_moments[0]
        positive = class_moments[1]
        priors = np.array([negative.count, positive.count]) / (
            negative.count + positive.count
        )
        means = np.array([negative.mean, positive.mean])
        variances = np.array([negative.variance, positive.variance])
        total_variance = (
            priors @ variances + priors.prod() * (positive.mean - negative.mean) ** 2
        )
        prior_log_odds = math.log(positive.count / negative.count)
        return BayesModel(
            data.features,
            prior_log_odds,
            means,
            variances + self.smoothing * total_variance.max(),
        )


@dataclass(eq=False)
class BayesModel(RiskModel):
    """A fitted Gaussian naive Bayes model. ``means`` and ``variances`` have shape (n_classes, n_features).

    Scoring sums log-likelihood ratios, so the probability stays defined when both densities underflow.
    """

    prior_log_odds: float
    means: np.ndarray
    variances: np.ndarray

    def _add_probability(self, df: DataFrame) -> DataFrame:
        terms = [literal(self.prior_log_odds)]
        for name, means, variances in zip(
            self.features, self.means.T, self.variances.T
        ):
            if variances.all():
                negative, positive = (
                    f"(pow({quoted(name)} - {literal(mean)}, 2) * {literal(0.5 / variance)})"
                    for mean, variance in zip(means, variances)
                )
                terms.append(
                    f"({negative} - {positive} + {literal(math.log(variances[0] / variances[1]) / 2)})"
                )
        return df.withColumn("probability", sigmoid(expr(sum_of(terms))))

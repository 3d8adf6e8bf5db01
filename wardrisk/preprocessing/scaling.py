"""Feature standardization to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wardrisk.estimators import Fitted, Learner, require_features
from wardrisk.functions.arrays import feature_array
from wardrisk.functions.sql_text import literal, quoted


@dataclass(frozen=True)
class Moments:
    """Row count with per-feature mean and population variance. Both are exact for constant features."""

    count: int
    mean: np.ndarray
    variance: np.ndarray


def feature_moments(
    df: DataFrame, features: Sequence[str], group_col: Column
) -> dict[object, Moments]:
    """Compute feature moments per group in a single scan.

    Features must have no missing values. Results are collected to the driver, so ``group_col`` should have low
    cardinality.
    """
    vector = array_to_vector(expr(feature_array(features)))
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        vector
    )
    moments = {}
    for group_key, stats in df.groupBy(group_col.alias("group")).agg(summary).collect():
        n = stats["count"]
        min_values = stats["min"].toArray()
        is_constant = min_values == stats["max"].toArray()
        mean = np.where(is_constant, min_values, stats["mean"].toArray())
        moments[group_key] = Moments(
            n, mean, np.where(is_constant, 0, stats["variance"].toArray() * (n - 1) / n)
        )
    return moments


@dataclass(eq=False)
class Standardizer(Learner):
    """Centres each feature and scales it by its population standard deviation. Constant features become exactly 0.

    MLlib's StandardScaler uses the sample standard deviation, and operates on vectors rather than named columns.
    """

    def _fit(self, df: DataFrame) -> Fitted:
        features = self.roles.features(df)
        empty_moments = Moments(0, np.zeros(len(features)), np.zeros(len(features)))
        moments = feature_moments(df, features, lit("all")).get("all", empty_moments)
        return Standardization(features, moments.mean, np.sqrt(moments.variance))


@dataclass(eq=False)
class Standardization(Fitted):
    features: list[str]
    means: np.ndarray
    deviations: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        require_features(df, self.features)
        return df.withColumns(
            {
                name: expr(
                    f"({quoted(name)} - {literal(mean)}) / {literal(std)}"
                    if std
                    else "0D"
                )
                for name, mean, std in zip(self.features, self.means, self.deviations)
            }
        )

"""Base classes for classifiers and fitted models, and the cached training set they share."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from wardrisk.estimators import ColumnRoles, Fitted, Learner, require_features
from wardrisk.functions.arrays import feature_array, to_matrix
from wardrisk.operators.blocks import Block, Blocks, Summary
from wardrisk.operators.metrics import predicted_class
from wardrisk.workspace import ship_package

# Sentinel fold ID: hold out nothing and fit on all rows.
NO_FOLD = -1

# Fitted models keyed by (classifier, held-out fold).
type FittedFolds = dict[tuple[Classifier, int], RiskModel]


def sample_features(
    df: DataFrame, key: str, features: Sequence[str], n_rows: int, seed: int
) -> np.ndarray:
    """Return the feature matrix of up to ``n_rows`` rows, sampled deterministically by a seeded hash of ``key``."""
    shuffled_df = df.orderBy(xxhash64(lit("draw"), lit(seed), key))
    return np.array(
        [
            row[0]
            for row in shuffled_df.selectExpr(feature_array(features))
            .limit(n_rows)
            .collect()
        ]
    )


class TrainingSet:
    """Labelled rows, validated and cached once for reuse across fits. Use as a context manager.

    Each block holds the features "x", the label "y" and the "fold", which is 0 if the input has no fold column.
    """

    def __init__(self, df: DataFrame, roles: ColumnRoles) -> None:
        self.df = df
        self.roles = roles
        self.features = roles.features(df)
        with_fold_df = df if "fold" in df.columns else df.withColumn("fold", lit(0))
        self.blocks = Blocks.of(
            with_fold_df, roles.key, self.features, y=roles.label, fold="fold"
        )
        try:
            self._check()
        except ValueError:
            self.blocks.release()
            raise

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()

    def without_fold(self, fold: int) -> TrainingSet:
        return TrainingSet(self.df.where(col("fold") != fold), self.roles)

    def draw(self, n_rows: int, seed: int) -> np.ndarray:
        return sample_features(self.df, self.roles.key, self.features, n_rows, seed)

    def _check(self) -> None:
        def count_invalid(block: Block) -> Summary:
            return {
                "gaps": (~np.isfinite(block["x"])).sum(axis=0),
                "labels": (~np.isin(block["y"], (0, 1))).sum(),
            }

        missing_counts, n_invalid_labels = self.blocks.total(count_invalid).values()
        if n_invalid_labels:
            raise ValueError(f"{self.roles.label} must be 0 or 1 in every row")
        if missing_counts.any():
            raise ValueError(
                f"impute these features before fitting: {', '.join(np.compress(missing_counts, self.features))}"
            )


@dataclass(eq=False)
class RiskModel(Fitted):
    """A fitted classifier that adds ``probability`` (of class 1) and ``prediction`` columns to a DataFrame."""

    features: list[str]

    @abstractmethod
    def _add_probability(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``probability`` and any explanatory columns added."""

    def _prediction(self) -> Column:
        return predicted_class(col("probability"))

    def _transform(self, df: DataFrame) -> DataFrame:
        require_features(df, self.features)
        return self._add_probability(df).withColumn("prediction", self._prediction())

    def _score_batches(
        self, df: DataFrame, score_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Column:
        """Return a column that applies ``score_fn`` to (n_rows, n_features) batches in an Arrow UDF."""
        ship_package(df.sparkSession)
        n_features = len(self.features)

        @arrow_udf("double")
        def score_rows(rows: pa.Array) -> pa.Array:
            return pa.array(score_fn(to_matrix(rows, n_features)))

        return score_rows(expr(feature_array(self.features)))


@dataclass(eq=False)
class Classifier(Learner):
    """An unfitted classifier."""

    @abstractmethod
    def fit_on(self, data: TrainingSet) -> RiskModel:
        """Fit on all rows of a training set."""

    def fit_without(self, folds: Sequence[int], data: TrainingSet) -> list[RiskModel]:
        """Fit one model per held-out fold. Override to share data passes across folds."""
        models = []
        for fold in folds:
            with (
                nullcontext(data) if fold == NO_FOLD else data.without_fold(fold)
            ) as train_data:
                models.append(self.fit_on(train_data))
        return models

    @classmethod
    def fit_together(
        cls, classifiers: Sequence[Classifier], folds: Sequence[int], data: TrainingSet
    ) -> FittedFolds:
        """Fit each classifier of this type per held-out fold. Override to also share passes across hyperparameters."""
        return {
            (classifier, fold): model
            for classifier in classifiers
            for fold, model in zip(folds, classifier.fit_without(folds, data))
        }

    def _fit(self, df: DataFrame) -> RiskModel:
        with TrainingSet(df, self.roles) as data:
            return self.fit_on(data)

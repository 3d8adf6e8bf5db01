"""Fit and score several classifiers on the same dataset."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from wardrisk.concurrency import run_concurrently
from wardrisk.estimators import ColumnRoles, Fitted
from wardrisk.functions.sql_text import quoted
from wardrisk.models.base import NO_FOLD, Classifier, RiskModel, TrainingSet
from wardrisk.models.trees import TreeModel
from wardrisk.operators.metrics import mean_probability
from wardrisk.operators.reshape import union_results
from wardrisk.sources.tables import create_small_table


@dataclass(eq=False)
class SoftVote(Classifier):
    """Averages its members' probabilities with equal weights. Members shared within a model set are fitted only once."""

    members: Mapping[str, Classifier]

    def fit_on(self, data: TrainingSet) -> RiskModel:
        return VotingModel(
            data.features, fit_folds(self.members, data, [NO_FOLD])[NO_FOLD].models
        )


@dataclass(eq=False)
class VotingModel(RiskModel):
    """A fitted soft-voting ensemble. Scoring also adds each member's probability as ``p_<member>``."""

    members: dict[str, RiskModel]

    def _add_probability(self, df: DataFrame) -> DataFrame:
        for name, member in self.members.items():
            df = member.transform(df).selectExpr(
                *map(quoted, df.columns), f"probability AS {quoted(f'p_{name}')}"
            )
        return df.withColumn(
            "probability",
            mean_probability([col(quoted(f"p_{name}")) for name in self.members]),
        )


@dataclass(eq=False)
class ModelSet(Fitted):
    """Named fitted classifiers. Scoring returns (model, key, label, probability, prediction) per model and row.

    The label is only passed through, and is null if the input has no label column.
    """

    models: dict[str, RiskModel]
    key: str
    label: str

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return (model, feature, importance, rank) for the tree models. Ranks start at 1; ties break by feature name."""
        rows = [
            (name, feature, importance)
            for name, model in self.models.items()
            if isinstance(model, TreeModel)
            for feature, importance in model.importances().items()
        ]
        rank = row_number().over(
            Window.partitionBy("model").orderBy(desc("importance"), "feature")
        )
        return create_small_table(
            spark, rows, "model string, feature string, importance double"
        ).withColumn("rank", rank)

    def _transform(self, df: DataFrame) -> DataFrame:
        label = quoted(self.label) if self.label in df.columns else "NULL"

        def score(model: RiskModel) -> DataFrame:
            scored = model.transform(df)
            return scored.selectExpr(
                quoted(self.key), f"int({label}) AS label", "probability", "prediction"
            )

        scores = run_concurrently(df.sparkSession, score, self.models.values())
        return union_results(dict(zip(self.models, scores)), "model")


def fit_models(
    classifiers: Mapping[str, Classifier],
    df: DataFrame,
    roles: ColumnRoles = ColumnRoles(),
) -> ModelSet:
    """Fit every classifier on all rows of ``df``, which is read and cached once."""
    with TrainingSet(df, roles) as data:
        return fit_folds(classifiers, data, [NO_FOLD])[NO_FOLD]


def fit_folds(
    classifiers: Mapping[str, Classifier], data: TrainingSet, folds: Sequence[int]
) -> dict[int, ModelSet]:
    """Return one model set per fold, fitted with that fold held out.

    Classifiers of the same type are batched so that they can share passes, and different types run concurrently.
    """
    distinct = dict.fromkeys(
        base
        for classifier in classifiers.values()
        for base in _iter_base_classifiers(classifier)
    )
    by_type = defaultdict(list)
    for classifier in distinct:
        by_type[type(classifier)].append(classifier)
    spark = data.df.sparkSession
    fitted = ChainMap(
        *run_concurrently(
            spark, lambda cls: cls.fit_together(by_type[cls], folds, data), by_type
        )
    )

    def resolve_model(classifier: Classifier, fold: int) -> RiskModel:
        if isinstance(classifier, SoftVote):
            return VotingModel(data.features, resolve_models(classifier.members, fold))
        return fitted[classifier, fold]

    def resolve_models(
        named_classifiers: Mapping[str, Classifier], fold: int
    ) -> dict[str, RiskModel]:
        return {
            name: resolve_model(classifier, fold)
            for name, classifier in named_classifiers.items()
        }

    return {
        fold: ModelSet(
            resolve_models(classifiers, fold), data.roles.key, data.roles.label
        )
        for fold in folds
    }


def _iter_base_classifiers(classifier: Classifier) -> Iterator[Classifier]:
    if isinstance(classifier, SoftVote):
        for member in classifier.members.values():
            yield from _iter_base_classifiers(member)
    else:
        yield classifier

"""Adapter for using any probabilistic MLlib classifier in a model set."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardrisk.functions.arrays import feature_array
from wardrisk.models.base import Classifier, RiskModel, TrainingSet
from wardrisk.workspace import ScratchScope, checkpoint

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_raw_prediction",
    "predictionCol": "_prediction",
}


def positive_probability(probabilities: Column) -> Column:
    """Extract the class 1 probability from an MLlib probability vector."""
    return vector_to_array(probabilities)[1]


@dataclass(eq=False)
class MLlibClassifier(Classifier):
    """Wraps an estimator such as ``MultilayerPerceptronClassifier``, overriding its column params."""

    estimator: Estimator

    def fit_on(self, data: TrainingSet) -> RiskModel:
        columns = _COLUMN_PARAMS | {"labelCol": data.roles.label}
        estimator = self.estimator.copy(
            {self.estimator.getParam(name): column for name, column in columns.items()}
        )
        # MLlib samples per partition, so repartition and sort by key to make the fit reproducible.
        key, label = data.roles.key, data.roles.label
        train_df = (
            _with_feature_vector(data.df, data.features)
            .repartition(data.blocks.n_blocks, key)
            .sortWithinPartitions(key)
        )
        with ScratchScope():
            pipeline_model = Pipeline(stages=[estimator]).fit(
                checkpoint(train_df.select(label, "_features"))
            )
        return MLlibModel(data.features, pipeline_model)


@dataclass(eq=False)
class MLlibModel(RiskModel):
    model: PipelineModel

    def _add_probability(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(_with_feature_vector(df, self.features))
        output_cols = {
            "probability": positive_probability(col("_probabilities")),
            "prediction": col("_prediction"),
        }
        return scored.withColumns(output_cols).drop(*_COLUMN_PARAMS.values())

    def _prediction(self) -> Column:
        return col("prediction").cast("int")


def _with_feature_vector(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumn("_features", array_to_vector(expr(feature_array(features))))

"""Jobs that train on ``model_cases`` and predict kidney injury for ``holdout_cases``.

Both tables are standardized with the training set's means and standard deviations. Holdout labels are only passed
through to the output.
"""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wardrisk.estimators import ColumnRoles
from wardrisk.functions.arrays import feature_array
from wardrisk.models.base import Classifier, TrainingSet
from wardrisk.models.catalog import CLASSIFIERS, TOP_FEATURES, get_classifiers
from wardrisk.models.model_set import fit_models
from wardrisk.models.near_neighbors import approximate_neighbors
from wardrisk.models.shapley import explain
from wardrisk.preprocessing import Standardizer
from wardrisk.sources.stored import StoredModel, StoredTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.pancreatitis import LABEL
from wardrisk.workspace import output_folder


def train_model(train_df: DataFrame, name: str) -> PipelineModel:
    """Fit a pipeline of a scaler followed by the named classifier from the catalog."""
    scaler = Standardizer().fit(train_df)
    return PipelineModel([scaler, CLASSIFIERS[name].fit(scaler.transform(train_df))])


def train_model_set(
    train_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> PipelineModel:
    """Fit a pipeline of a scaler followed by a set of classifiers."""
    scaler = Standardizer().fit(train_df)
    return PipelineModel([scaler, fit_models(classifiers, scaler.transform(train_df))])


def logistic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with L2-regularized logistic regression."""
    return _predict(spark, data_dir, "logistic")


def forest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a random forest of 100 fully grown trees."""
    return _predict(spark, data_dir, "forest")


def svm_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with an RBF-kernel support vector machine, returning the margin and a calibrated probability."""
    return _predict(spark, data_dir, "svm")


def knn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with k-nearest neighbors (k=5), including the distance to the fifth neighbor."""
    scores_df = _predict(spark, data_dir, "knn")
    return scores_df.selectExpr(
        "stay_id",
        "label",
        "probability",
        "prediction",
        "farthest_distance AS fifth_distance",
    )


def bayes_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with Gaussian naive Bayes."""
    return _predict(spark, data_dir, "bayes")


def gbm_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with gradient boosting using default hyperparameters: 100 trees of depth 3."""
    return _predict(spark, data_dir, "gbm")


def study_gbm_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the study's gradient boosting model: 50 trees of depth 2, with at least 10 rows per leaf."""
    return _predict(spark, data_dir, "study_gbm")


def newton_boost_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with second-order boosting, using level-wise tree growth and L2-regularized leaf weights."""
    return _predict(spark, data_dir, "newton_boost")


def leafwise_boost_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with second-order boosting that splits its best leaf first."""
    return _predict(spark, data_dir, "leafwise_boost")


def voting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict by soft voting over logistic regression and two boosted models, including each member's probability."""
    return _predict(spark, data_dir, "voting")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's odds ratio for kidney injury per standard deviation of each feature."""
    _, model = train_model(
        DataFolder(spark, data_dir)["model_cases"], "logistic"
    ).stages
    return model.odds_ratios(spark)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the random forest and both gradient boosting models, and flag the top 15."""
    _, models = train_model_set(
        DataFolder(spark, data_dir)["model_cases"],
        get_classifiers("forest", "gbm", "study_gbm"),
    ).stages
    return models.importances(spark).withColumn(
        f"in_top_{TOP_FEATURES}", col("rank") <= TOP_FEATURES
    )


def explain_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout case's log-odds from the study's boosted model into exact per-feature Shapley values."""
    tables = DataFolder(spark, data_dir)
    scaler = Standardizer().fit(tables["model_cases"])
    with TrainingSet(
        scaler.transform(tables["model_cases"]), ColumnRoles()
    ) as training_set:
        model = CLASSIFIERS["study_gbm"].fit_on(training_set)
        holdout_df = scaler.transform(
            tables["holdout_cases"].withColumn(
                "values", expr(feature_array(training_set.features))
            )
        )
        shapley_df = explain(model, training_set.blocks, model.transform(holdout_df))

    def prepend_sort_key(entry: Column) -> Column:
        return struct(
            -F.abs(entry["contributions"]),
            entry["features"],
            entry["values"],
            entry["contributions"],
        )

    with_feature_names_df = shapley_df.withColumn(
        "features", lit(training_set.features)
    )
    sorted_contributions = sort_array(
        transform(arrays_zip("features", "values", "contributions"), prepend_sort_key)
    )
    return with_feature_names_df.select(
        "stay_id", "base_log_odds", "probability", posexplode(sorted_contributions)
    ).selectExpr(
        "stay_id",
        "col.features AS feature",
        "col.values AS value",
        "col.contributions AS contribution",
        "pos + 1 AS rank",
        "base_log_odds",
        "probability",
    )


def save_models(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Train all ten models on ``model_cases`` and save them with the fitted scaler."""
    pipeline_model = train_model_set(
        DataFolder(spark, data_dir)["model_cases"], CLASSIFIERS
    )
    StoredModel(output_folder(spark, output_dir) / "models").write(pipeline_model)


def score_new_cases(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score the holdout cases with the models previously saved in the output folder, and write the scores."""
    output_location = output_folder(spark, output_dir)
    scores_df = (
        StoredModel(output_location / "models")
        .read()
        .transform(DataFolder(spark, data_dir)["holdout_cases"])
    )
    return StoredTable(output_location / "scores").write(scores_df)


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save all ten models, then score the holdout cases using only the saved artifacts."""
    output_path = output_folder(spark, output_dir).path
    save_models(spark, data_dir, output_path)
    return score_new_cases(spark, data_dir, output_path)


def approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar training patients for each holdout case using approximate nearest neighbor search."""
    tables = DataFolder(spark, data_dir)
    scaler = Standardizer().fit(tables["model_cases"])
    with TrainingSet(
        scaler.transform(tables["model_cases"]), ColumnRoles()
    ) as training_set:
        neighbors_df = approximate_neighbors(
            training_set, scaler.transform(tables["holdout_cases"])
        )
    return neighbors_df.selectExpr(
        "key AS stay_id",
        "rank",
        "neighbor AS neighbor_stay_id",
        "distance",
        "neighbor_label",
    )


def _predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Train the named model and return ``stay_id``, ``label`` and its output columns for the holdout cases."""
    tables = DataFolder(spark, data_dir)
    holdout_df = tables["holdout_cases"]
    scores_df = train_model(tables["model_cases"], name).transform(holdout_df)
    return scores_df.select(
        "stay_id",
        col(LABEL).alias("label"),
        *scores_df.columns[len(holdout_df.columns) :],
    )

"""External validation: train a model on partner hospital data and evaluate it on the local hospital cohort."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from wardrisk.estimators import ColumnRoles
from wardrisk.functions.sql_text import quoted
from wardrisk.models.catalog import CLASSIFIERS
from wardrisk.operators.metrics import predicted_class
from wardrisk.operators.profiling import text_columns
from wardrisk.operators.reshape import union_results
from wardrisk.operators.roc import evaluate_scores
from wardrisk.plans.comparison import SIX_METRICS
from wardrisk.plans.stages import StudyRun
from wardrisk.preprocessing import Standardizer, preparation
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.stored import StoredModel, StoredTable
from wardrisk.sources.tables import DataFolder
from wardrisk.workspace import ScratchScope, output_folder

ROLES = ColumnRoles()


def save_partner_model(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Fit preprocessing, scaling and the voting ensemble on the partner extract, and save them as one pipeline."""
    pipeline = Pipeline(
        stages=[*preparation().getStages(), Standardizer(), CLASSIFIERS["voting"]]
    )
    with ScratchScope():
        model = pipeline.fit(DataFolder(spark, data_dir)["feature_extract"])
        StoredModel(output_folder(spark, output_dir) / "partner_model").write(model)


def validate_partner_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score the hospital cohort from its raw tables with the saved pipeline, and export per-model metrics."""
    run = StudyRun(spark, data_dir, output_dir)
    pipeline = StoredModel(run.output / "partner_model").read()
    features = run.features()
    ensemble = pipeline.stages[-1]
    numeric_cols = sorted(
        set(ensemble.features) - set(text_columns(features, ensemble.features))
    )
    n_imputed = sum(
        (
            nanvl(col(quoted(name)), lit(None)).isNull().cast("int")
            for name in numeric_cols
        ),
        lit(0),
    )
    prob_cols = {name: f"p_{name}" for name in ensemble.members} | {
        "voting": "probability"
    }

    scored = pipeline.transform(
        features.withColumns({"n_imputed": n_imputed, "label": col(ROLES.label)})
    )
    output_cols = (
        "stay_id",
        "subject_id",
        "label",
        "n_imputed",
        *prob_cols.values(),
        "prediction",
    )
    scores = StoredTable(run.output / "hospital_scores").write(
        scored.select(*output_cols)
    )

    by_model = {
        name: scores.selectExpr("label", f"{column} AS probability")
        for name, column in prob_cols.items()
    }
    predictions = union_results(by_model, "model").withColumn(
        "prediction", predicted_class(col("probability"))
    )
    CsvExport(run.output / "hospital_metrics").write_sorted(
        evaluate_scores(predictions).select("model", *SIX_METRICS), "model"
    )
    return scores


def score_hospital_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the partner model, then score the hospital cohort using only the persisted model."""
    output_path = output_folder(spark, output_dir).path
    save_partner_model(spark, data_dir, output_path)
    return validate_partner_model(spark, data_dir, output_path)

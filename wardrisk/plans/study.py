"""End-to-end study jobs, from the hospital source tables to the leaderboard.

A job rerun with the same output folder resumes from its persisted stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardrisk.estimators import ColumnRoles
from wardrisk.models.catalog import CLASSIFIERS
from wardrisk.plans.comparison import (
    LEADERBOARD_COLUMNS,
    compare_models,
    write_leaderboard,
)
from wardrisk.plans.preparation import preprocess
from wardrisk.plans.stages import StudyRun
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import HOSPITAL_SCHEMAS
from wardrisk.studies.definition import Study
from wardrisk.studies.examples import HEART_FAILURE
from wardrisk.studies.pancreatitis import STUDY


def build_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each adult pancreatitis patient's first eligible stay, add baseline creatinine and persist the cohort."""
    return StudyRun(spark, data_dir, output_dir).cohort()


def label_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the cohort for kidney injury within seven days and persist the result."""
    return StudyRun(spark, data_dir, output_dir).labels()


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the labelled cohort's feature table, persist it and export it as CSV sorted by patient."""
    run = StudyRun(spark, data_dir, output_dir)
    run.drop("features")
    return _export_features(run)


def run_configured_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_file: str | None = None,
) -> DataFrame:
    """Build and export the feature table for a study defined in a JSON file (default: the heart failure example)."""
    study = _read_study(spark, study_file) if study_file else HEART_FAILURE
    return _export_features(StudyRun(spark, data_dir, output_dir, study))


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_file: str | None = None,
) -> DataFrame:
    """Run a study end to end: cohort, labels, features, preprocessing and the leaderboard of all ten models."""
    run = StudyRun(
        spark,
        data_dir,
        output_dir,
        _read_study(spark, study_file) if study_file else STUDY,
    )
    run.tables.check(HOSPITAL_SCHEMAS)
    roles = ColumnRoles(label=run.study.outcome.label)

    features_df = _export_features(run)
    processed_df = run.stage(
        "processed",
        lambda: preprocess(features_df, run.output, roles),
        after="features",
    )
    CsvExport(run.output / "processed_csv").write_sorted(processed_df, "subject_id")

    metrics_df = run.stage(
        "leaderboard",
        lambda: compare_models(processed_df, CLASSIFIERS, roles).metrics,
        after="processed",
    )
    write_leaderboard(metrics_df, run.output)
    n_features = lit(len(roles.features(processed_df))).alias("n_features")
    return metrics_df.select("model", "rank", n_features, *LEADERBOARD_COLUMNS)


def _read_study(spark: SparkSession, study_file: str) -> Study:
    return Study.from_json(Location(spark, str(study_file)).read_text())


def _export_features(run: StudyRun) -> DataFrame:
    features_df = run.features()
    CsvExport(run.output / "features_csv").write_sorted(features_df, "subject_id")
    return features_df

"""Jobs that profile partner hospitals' features before modelling."""

from pyspark.sql import DataFrame, SparkSession

from wardrisk.estimators import ColumnRoles
from wardrisk.operators.profiling import (
    compare_distributions,
    describe_by_class,
    measure_gaps,
    numeric_columns,
    pairwise_correlations,
    quantile_cuts,
)
from wardrisk.preprocessing.gaps import MAX_MISSING_RATE
from wardrisk.sources.tables import DataFolder

ROLES = ColumnRoles()


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing rate and flag the features that are too sparse to keep."""
    extract = DataFolder(spark, data_dir)["feature_extract"]
    return measure_gaps(extract, ROLES.features(extract), MAX_MISSING_RATE)


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric feature for patients with and without kidney injury (the study's "Table 1")."""
    extract = DataFolder(spark, data_dir)["feature_extract"]
    return describe_by_class(
        extract, numeric_columns(extract, ROLES.features(extract)), ROLES.label
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the label, to detect redundancy and target leakage."""
    extract = DataFolder(spark, data_dir)["feature_extract"]
    return pairwise_correlations(
        extract, [ROLES.label, *numeric_columns(extract, ROLES.features(extract))]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and holdout sets."""
    tables = DataFolder(spark, data_dir)
    drift = compare_distributions(
        tables["model_cases"],
        tables["holdout_cases"],
        ROLES.features(tables["model_cases"]),
    )
    return drift.withColumnsRenamed(
        {"earlier_mean": "training_mean", "later_mean": "holdout_mean"}
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cut points for 256 equal-frequency bins per model feature, with at most 0.1% rank error."""
    cases = DataFolder(spark, data_dir)["model_cases"]
    return quantile_cuts(cases, ROLES.features(cases), n_bins=256, rank_error=0.001)

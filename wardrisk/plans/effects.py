"""Estimate associations between patient characteristics and kidney injury, accounting for censoring and missing data."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from wardrisk.concurrency import run_concurrently
from wardrisk.estimators import ColumnRoles
from wardrisk.functions.sql_text import quoted
from wardrisk.models.base import TrainingSet
from wardrisk.models.catalog import CLASSIFIERS
from wardrisk.models.hazards import fit_hazards
from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.comorbidities import add_code_flags
from wardrisk.operators.outcome import times_to_onset
from wardrisk.preprocessing import CategoryEncoder, SparseFeatureFilter
from wardrisk.preprocessing.multiple_imputation import MultipleImputer, pool_estimates
from wardrisk.preprocessing.scaling import Standardization
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.stored import StoredTable
from wardrisk.sources.tables import DataFolder, create_small_table
from wardrisk.studies.pancreatitis import COMORBIDITIES, KIDNEY_INJURY, STUDY
from wardrisk.workspace import ScratchScope, materialize, output_folder

ROLES = ColumnRoles()

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def model_time_to_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kidney injury hazard ratios for age and comorbidities using a penalised Cox model.

    Cohort patients are followed until injury onset, or censored at their last creatinine reading during follow-up.
    """
    tables = DataFolder(spark, data_dir)
    covariates = ["age_decades", *(comorbidity.name for comorbidity in COMORBIDITIES)]
    with ScratchScope():
        survival_times = times_to_onset(
            select_index_stays(tables, STUDY), tables["labevents"], KIDNEY_INJURY
        )
        with_age = survival_times.withColumn("age_decades", col("admission_age") / 10)
        patients = materialize(
            add_code_flags(with_age, tables["diagnoses_icd"], COMORBIDITIES)
        )
        model = fit_hazards(patients, "stay_id", covariates)
    terms = zip(covariates, np.exp(model.weights).tolist(), model.std_errors.tolist())
    schema = "term string, hazard_ratio double, std_error double, n_patients bigint, n_events bigint"
    return create_small_table(
        spark, [(*term, model.n_patients, model.n_events) for term in terms], schema
    )


def pool_multiple_imputations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate odds ratios per standard deviation, with confidence intervals that account for missing data.

    Fits a logistic regression to each of five imputed datasets and pools the estimates. The datasets are written to
    ``completed_copies``, and their coefficients and coefficient variances are exported to ``copy_weights_csv``.
    """
    df = DataFolder(spark, data_dir)["feature_extract"]
    output = output_folder(spark, output_dir)
    for step in (CategoryEncoder(), SparseFeatureFilter()):
        df = step.fit(df).transform(df)
    features = ROLES.features(df)
    imputer = MultipleImputer()
    logistic = CLASSIFIERS["logistic"]
    imputed = StoredTable(output / "completed_copies").write(
        imputer.fit(df).transform(df)
    )
    null_counts, scaler = _compute_observed_stats(df, features)

    def fit_imputed_dataset(imputation_id: int) -> list[tuple]:
        with TrainingSet(
            scaler.transform(imputed.where(col("copy") == imputation_id).drop("copy")),
            ROLES,
        ) as data:
            model = logistic.fit_on(data)
            terms = zip(
                features,
                model.weights.tolist(),
                logistic.weight_variances(model, data).tolist(),
            )
        return [(imputation_id, *term) for term in terms]

    rows = sum(
        run_concurrently(spark, fit_imputed_dataset, range(1, imputer.copies + 1)), []
    )
    estimates = create_small_table(
        spark, rows, "copy int, feature string, coefficient double, variance double"
    ).coalesce(1)
    CsvExport(output / "copy_weights_csv").write(estimates)
    imputed_counts = create_small_table(
        spark, zip(features, null_counts), "feature string, n_imputed bigint"
    )
    z_scores = {"odds_ratio": 0, "odds_low": -Z_95, "odds_high": Z_95}
    odds_ratio_cols = {
        name: exp(col("coefficient") + z * col("std_error"))
        for name, z in z_scores.items()
    }
    return imputed_counts.join(
        pool_estimates(estimates, "feature"), "feature"
    ).withColumns(odds_ratio_cols)


def _compute_observed_stats(
    df: DataFrame, features: list[str]
) -> tuple[tuple[int, ...], Standardization]:
    """Return missing counts per feature, and a scaler using the observed mean and population standard deviation."""

    def stats_expr(column: str) -> str:
        stddev = f"if(min({column}) < max({column}), stddev_pop({column}), 0)"
        return (
            f"struct(count(*) - count({column}), coalesce(avg({column}), 0), {stddev})"
        )

    stats = df.selectExpr(
        *(stats_expr(f"nanvl(double({quoted(name)}), NULL)") for name in features)
    ).first()
    null_counts, means, stddevs = zip(*stats)
    return null_counts, Standardization(features, np.array(means), np.array(stddevs))

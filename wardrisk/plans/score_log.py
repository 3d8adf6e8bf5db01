"""Jobs that evaluate deployed models from the score log. Duplicate rows and rescored stays are counted each time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardrisk.functions.numbers import sigmoid
from wardrisk.models.calibration import calibrated_probability, fit_sigmoids
from wardrisk.operators.feature_table import explode_dimensions
from wardrisk.operators.metrics import (
    classification_metrics,
    metrics_by_cutoff,
    rank_models,
    reliability,
    soft_vote_from_log,
)
from wardrisk.operators.roc import (
    auc_confidence,
    auc_differences,
    estimate_auc,
    evaluate_scores,
    roc_auc,
    roc_curve,
)
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.stored import StoredTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import ATTRIBUTES
from wardrisk.workspace import materialize, output_folder

# Deployed models in the soft-voting ensemble, in the order their logged probabilities are summed.
VOTING_MEMBERS = ("ward_glm", "ward_gbm", "ward_boost")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, sensitivity, specificity and predictive values."""
    return classification_metrics(_read_score_log(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at every whole-percent cutoff, for choosing an alert threshold."""
    return metrics_by_cutoff(_read_score_log(spark, data_dir)).drop("accuracy")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve for plotting, dropping redundant points."""
    return roc_curve(_read_score_log(spark, data_dir))


def rank_models_by_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by exact AUC, flag the best one and export the ranking as CSV."""
    ranked_df = rank_models(roc_auc(_read_score_log(spark, data_dir)))
    report_df = materialize(
        ranked_df.selectExpr("*", "rank = 1 AND auc IS NOT NULL AS is_best")
    )
    CsvExport(output_folder(spark, output_dir) / "auc_ranking").write_sorted(
        report_df, "rank"
    )
    return report_df


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC, to show which differences may be due to chance."""
    return auc_confidence(_read_score_log(spark, data_dir))


def paired_auc_differences(
    spark: SparkSession, data_dir: str, champion: str = "ward_glm"
) -> DataFrame:
    """Run a paired AUC test of each model against the champion, using the stays that both scored."""
    return auc_differences(_read_score_log(spark, data_dir), champion)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each model's calibration by comparing predicted risk with the observed rate in ten bins."""
    return reliability(_read_score_log(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.005 in a single scan."""
    return estimate_auc(_read_score_log(spark, data_dir), max_error=0.005)


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest probabilities from three deployed models into one score per stay."""
    return soft_vote_from_log(_read_score_log(spark, data_dir), VOTING_MEMBERS)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's sensitivity, specificity and AUC by gender, race, insurance and admission type."""
    tables = DataFolder(spark, data_dir)
    scores_df = tables["risk_scores"].join(
        tables["feature_extract"].select("stay_id", *ATTRIBUTES), "stay_id"
    )
    group_cols = ["model", "dimension", "group_value"]
    metrics_df = evaluate_scores(
        explode_dimensions(scores_df, {name: col(name) for name in ATTRIBUTES}),
        group_cols,
    )
    count_exprs = ["n_positive + n_negative AS n_rows", "n_positive"]
    return metrics_df.selectExpr(
        *group_cols, *count_exprs, "sensitivity", "specificity", "auc"
    )


def calibrate_margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sigmoid (Platt scaling) to each model's margins and write the calibrated probability for every margin."""
    score_log_df = _read_score_log(spark, data_dir)
    sigmoid_params_df = fit_sigmoids(score_log_df)
    margins_df = score_log_df.dropna(subset=["margin"]).join(
        sigmoid_params_df, "model", "left"
    )
    probability = calibrated_probability(
        col("margin"), col("slope"), col("intercept")
    ).alias("calibrated_probability")
    StoredTable(output_folder(spark, output_dir) / "calibrated_scores").write(
        margins_df.select(*score_log_df.columns, probability)
    )
    return sigmoid_params_df.withColumn(
        "probability_at_zero", sigmoid(col("intercept"))
    ).drop("intercept")


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["risk_scores"]

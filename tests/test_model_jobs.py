"""Test the model jobs on the sample tables for holdout accuracy and consistency with each other."""

import numpy as np
import pandas as pd
import pytest

from tests.by_hand import brute_force_knn, sigmoid
from tests.support import collect_by_key, pairwise_auc, run_sql
from wardrisk.models import catalog
from wardrisk.plans import risk, validation
from wardrisk.plans.study_sql import FEATURE_TABLE_SQL
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.folders import Location

MIN_AUC = dict.fromkeys(catalog.CLASSIFIERS, 0.67) | {"knn": 0.57, "bayes": 0.62}


@pytest.fixture(scope="module")
def cases(data_dir):
    """Return the training and holdout cases ordered by stay_id, each paired with its standardised features."""
    queries = (f"FROM {name}_cases ORDER BY stay_id" for name in ("model", "holdout"))
    train, holdout = (run_sql(query, data_dir).to_pandas() for query in queries)
    x = train.iloc[:, 4:].to_numpy()
    stds = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    return [
        (pdf, (pdf.iloc[:, 4:].to_numpy() - x.mean(axis=0)) / stds)
        for pdf in (train, holdout)
    ]


@pytest.fixture(scope="module")
def saved_scores(spark, data_dir):
    scores = (
        risk.score_with_saved_models(spark, data_dir)
        .orderBy("stay_id")
        .toArrow()
        .to_pandas()
    )
    return dict(list(scores.groupby("model")))


def test_every_model_meets_minimum_holdout_auc(saved_scores):
    aucs = {
        name: pairwise_auc(scores.label, scores.probability)
        for name, scores in saved_scores.items()
    }
    assert aucs.keys() == MIN_AUC.keys()
    for name, auc in aucs.items():
        assert auc >= (
            MIN_AUC[name] if name in ("knn", "bayes") else aucs["logistic"] - 0.07
        ), name


@pytest.mark.parametrize("name", catalog.CLASSIFIERS)
def test_standalone_model_scores_match_saved_model_scores(
    spark, data_dir, saved_scores, name
):
    standalone = (
        getattr(risk, f"{name}_risk")(spark, data_dir)
        .orderBy("stay_id")
        .toArrow()
        .to_pandas()
    )
    for column in ("stay_id", "label", "probability", "prediction"):
        assert standalone[column].to_numpy() == pytest.approx(
            saved_scores[name][column].to_numpy(), rel=0, abs=1e-12
        )


def test_odds_ratios_match_converged_logistic_coefficients(
    spark, data_dir, cases, saved_scores
):
    (train, x), (_, x_holdout) = cases
    terms = collect_by_key(
        risk.logistic_odds_ratios(spark, data_dir), "term", "coefficient", "odds_ratio"
    )
    weights = np.array([terms[name][0] for name in train.columns[4:]])
    intercept = terms["intercept"][0]

    residuals = sigmoid(x @ weights + intercept) - train.aki_outcome.to_numpy()
    assert np.abs([*(residuals @ x + weights), residuals.sum()]).max() < 1e-6
    assert terms["aids"] == (0, 1) and all(
        ratio == pytest.approx(np.exp(weight)) for weight, ratio in terms.values()
    )
    assert saved_scores["logistic"].probability.to_numpy() == pytest.approx(
        sigmoid(x_holdout @ weights + intercept)
    )


def test_importances_are_normalised_and_rank_kidney_features_in_top_15(
    spark, large_data_dir
):
    importances = (
        risk.feature_importances(spark, large_data_dir)
        .orderBy("rank")
        .toArrow()
        .to_pandas()
    )
    assert set(importances.model) == {"forest", "gbm", "study_gbm"}
    for _, rows in importances.groupby("model"):
        assert (
            rows["rank"].tolist() == list(range(1, 45))
            and rows.in_top_15.tolist() == [True] * 15 + [False] * 29
        )
        assert (
            rows.importance.sum() == pytest.approx(1)
            and rows.importance.is_monotonic_decreasing
        )
        assert rows.importance[rows.feature == "aids"].item() == 0
        assert {"creatinine_max", "urineoutput_24hr"} <= set(
            rows.feature[rows.in_top_15]
        )


def test_feature_contributions_sum_to_study_model_prediction(
    spark, data_dir, cases, saved_scores
):
    explanations = (
        risk.explain_patient_risk(spark, data_dir)
        .orderBy("stay_id", "rank")
        .toArrow()
        .to_pandas()
    )
    by_stay = explanations.groupby("stay_id")
    holdout = cases[1][0]
    expected = saved_scores["study_gbm"].probability.to_numpy()
    assert by_stay.probability.first().to_numpy() == pytest.approx(expected, abs=1e-12)
    assert sigmoid(
        by_stay.base_log_odds.first() + by_stay.contribution.sum()
    ).to_numpy() == pytest.approx(expected)
    ranked = explanations.assign(size=-explanations.contribution.abs()).sort_values(
        ["stay_id", "size", "feature"]
    )
    assert ranked.index.equals(explanations.index)
    assert np.array_equal(
        explanations.value[explanations.feature == "creatinine_max"],
        holdout.creatinine_max,
    )


def test_approx_neighbors_meet_minimum_recall(spark, data_dir, cases):
    (train, x), (holdout, x_holdout) = cases
    neighbors = (
        risk.approx_neighbors(spark, data_dir)
        .orderBy("stay_id", "rank")
        .toArrow()
        .to_pandas()
    )
    neighbor_indices = np.searchsorted(
        train.stay_id, neighbors.neighbor_stay_id
    ).reshape(len(holdout), 5)
    distances = neighbors.distance.to_numpy().reshape(neighbor_indices.shape)

    assert distances == pytest.approx(
        np.linalg.norm(x[neighbor_indices] - x_holdout[:, None], axis=2)
    )
    assert np.all(np.diff(distances) >= 0) and np.all(
        np.diff(np.sort(neighbor_indices)) > 0
    )
    assert np.array_equal(
        neighbors.neighbor_label, train.aki_outcome.to_numpy()[neighbor_indices.ravel()]
    )
    assert (
        np.mean(distances <= brute_force_knn(x, x_holdout, 5)[1][:, -1:] + 1e-9) >= 0.8
    )


def test_partner_model_scores_hospital_cohort(spark, data_dir, tmp_path):
    scores = (
        validation.score_hospital_cohort(spark, data_dir, str(tmp_path))
        .orderBy("stay_id")
        .toArrow()
        .to_pandas()
    )
    cohort = run_sql(FEATURE_TABLE_SQL, data_dir).to_pandas().sort_values("stay_id")
    extract = (
        run_sql("FROM feature_extract", data_dir).to_pandas().select_dtypes("number")
    )
    assert np.array_equal(
        scores[["stay_id", "label"]], cohort[["stay_id", "aki_outcome"]]
    )
    assert np.array_equal(
        scores.n_imputed,
        cohort[extract.columns[extract.isna().mean() <= 0.2]].isna().sum(axis=1),
    )
    assert scores.probability.to_numpy() == pytest.approx(
        scores.filter(regex="^p_").mean(axis=1)
    )

    aucs = collect_by_key(
        CsvExport(Location(spark, str(tmp_path / "hospital_metrics"))).read(),
        "model",
        "auc",
    )
    assert len(aucs) == 4 and aucs["voting"] == pytest.approx(
        pairwise_auc(scores.label, scores.probability)
    )
    assert aucs["voting"] >= 0.65

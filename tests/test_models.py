"""Test each classifier against a reference implementation or on data only a correct implementation can fit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql.functions import desc

from tests.by_hand import (
    reference_boosting_probabilities,
    make_cases_df,
    collect_as_numpy,
    reference_svm_margins,
)
from tests.support import assert_same_rows, executed_plan, pairwise_auc
from wardrisk.estimators import ColumnRoles
from wardrisk.models import (
    BoostedTrees,
    GaussianBayes,
    KernelSVM,
    Logistic,
    MLlibClassifier,
    ModelSet,
    NearestNeighbors,
    RandomForest,
    SoftVote,
    fit_models,
    forest_model,
)
from wardrisk.models.base import TrainingSet
from wardrisk.models.numerics import ConvergenceWarning
from wardrisk.models.trees import Binning
from wardrisk.operators import blocks


def make_fast_classifiers() -> dict:
    logistic = Logistic()
    boosted = BoostedTrees(trees=3, depth=2)
    return {
        "logistic": logistic,
        "bayes": GaussianBayes(),
        "svm": KernelSVM(n_landmarks=20),
        "knn": NearestNeighbors(),
        "forest": RandomForest(trees=8, branch_rows=60),
        "boosted": boosted,
        "vote": SoftVote({"logistic": logistic, "boosted": boosted}),
    }


def make_noisy_cases(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels where risk increases with f0 and f1 * f2; f3 is noise and f4 is constant."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(n_rows, 4)), np.ones(n_rows)])
    return x, (
        x[:, 0] + 2 * x[:, 1] * x[:, 2] + 0.5 * rng.normal(size=n_rows) > 0
    ).astype(int)


def fit_predict_probabilities(classifier, train_df, test_df=None) -> np.ndarray:
    return collect_as_numpy(
        classifier.fit(train_df).transform(train_df if test_df is None else test_df),
        "probability",
    )


def test_logistic_regression_matches_mllib(spark):
    x, y = make_noisy_cases(400)
    df = make_cases_df(spark, np.column_stack([x[:, :4], x[:, 0] * 1.001]), y)
    mllib = LogisticRegression(
        regParam=1 / (0.5 * len(y)), standardization=False, tol=1e-14, maxIter=500
    )
    expected = fit_predict_probabilities(MLlibClassifier(mllib), df)
    assert fit_predict_probabilities(Logistic(c=0.5), df) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "settings",
    [
        BoostedTrees(trees=7, depth=3, rate=0.3, min_leaf=10),
        BoostedTrees(trees=7, depth=3, second_order=True, l2=1.0, min_hessian=3.0),
        BoostedTrees(
            trees=5,
            depth=5,
            min_leaf=12,
            second_order=True,
            min_hessian=0.001,
            max_leaves=6,
        ),
    ],
    ids=["first order", "second order", "best leaf first"],
)
def test_boosting_matches_exhaustive_split_search(spark, settings):
    x, y = make_noisy_cases(500)
    x = np.clip(np.rint(x * 2), -3, 3)
    expected = reference_boosting_probabilities(x, y, settings)
    assert fit_predict_probabilities(
        settings, make_cases_df(spark, x, y)
    ) == pytest.approx(expected, abs=1e-9)


def test_svm_approximates_exact_kernel_svm_when_all_rows_are_landmarks(spark):
    x, y = make_noisy_cases(200)
    df = make_cases_df(spark, x, y)
    scored_df = KernelSVM().fit(df).transform(df)
    margins, probabilities, predictions = collect_as_numpy(
        scored_df, "margin", "probability", "prediction"
    ).T

    kernel = np.exp(-np.square(x[:, None] - x).sum(axis=2) / (x.shape[1] * x.var()))
    assert np.abs(margins - reference_svm_margins(kernel, y)).max() < 0.1
    assert np.array_equal(predictions, margins > 0)
    assert np.all(np.diff(probabilities[np.argsort(margins)]) >= 0)


def test_svm_outperforms_linear_model_on_concentric_circles(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 600)
    angles = rng.uniform(0, 2 * np.pi, 600)
    x = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * (1 + y + 0.1 * rng.normal(size=600))[:, None]
    )
    train_df = make_cases_df(spark, x[:400], y[:400])
    test_df = make_cases_df(spark, x[400:])
    assert (
        pairwise_auc(
            y[400:],
            fit_predict_probabilities(KernelSVM(n_landmarks=30), train_df, test_df),
        )
        > 0.99
    )
    assert (
        pairwise_auc(y[400:], fit_predict_probabilities(Logistic(), train_df, test_df))
        < 0.65
    )


@pytest.mark.parametrize(
    "branch_rows",
    [0, 100, 10_000],
    ids=["all shared", "mixed", "branches below the root"],
)
def test_forest_auc_is_comparable_to_mllib_for_any_branch_size(spark, branch_rows):
    (x, y), (x_test, y_test) = make_noisy_cases(800), make_noisy_cases(800, seed=1)
    train_df = make_cases_df(spark, x, y)
    test_df = make_cases_df(spark, x_test)
    model = RandomForest(trees=40, branch_rows=branch_rows).fit(train_df)
    mllib = MLlibClassifier(
        RandomForestClassifier(
            numTrees=40, maxDepth=12, featureSubsetStrategy="2", seed=0
        )
    )

    mllib_auc = pairwise_auc(
        y_test, fit_predict_probabilities(mllib, train_df, test_df)
    )
    assert (
        pairwise_auc(y_test, collect_as_numpy(model.transform(test_df), "probability"))
        > mllib_auc - 0.015
    )
    assert (
        np.mean(collect_as_numpy(model.transform(train_df), "prediction") == y) > 0.995
    )
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["f4"]
        == 0
        < importances["f3"]
        < min(importances["f0"], importances["f1"], importances["f2"])
    )


def test_forest_skips_constant_features_and_stops_splitting_identical_rows(spark):
    x = np.zeros((3000, 30))
    x[1500:, 17] = 1
    y = np.concatenate([np.arange(1500) % 4 == 0, np.ones(1500)])
    probabilities = fit_predict_probabilities(
        RandomForest(trees=10, branch_rows=100), make_cases_df(spark, x, y)
    )
    assert probabilities[:1500] == pytest.approx(0.25, abs=0.03) and np.all(
        probabilities[1500:] == 1
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"BATCH_BYTES": 0, "SCORING_ROWS": 16},
        {"BATCH_BYTES": 4000, "MIN_TOPS_PER_BATCH": 1},
    ],
    ids=["rows go to shared-out branches", "trees come in batches"],
)
def test_forest_scores_are_unchanged_when_trees_exceed_batch_size(
    spark, monkeypatch, limits
):
    df = make_cases_df(spark, *make_noisy_cases(300))
    model = RandomForest(trees=5).fit(df)
    expected_df = model.transform(df)
    assert "Exchange" not in executed_plan(expected_df)
    for name, limit in limits.items():
        monkeypatch.setattr(forest_model, name, limit)
    assert_same_rows(model.transform(df), expected_df, tolerance=0)


def test_bin_edges_match_global_quantiles(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 70)
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.standard_cauchy(1000), rng.integers(0, 9, 1000), rng.random(1000) < 0.002]
    )
    with TrainingSet(make_cases_df(spark, x), ColumnRoles()) as training_set:
        bin_edges = Binning.fit(training_set.blocks, 255).cuts
    expected = np.sort(x, axis=0)[np.arange(254) * 1000 // 254].T
    assert [edges.tolist() for edges in bin_edges] == [
        np.unique(edges).tolist() for edges in expected
    ]


def test_fit_warns_when_max_iterations_is_reached(spark):
    with pytest.warns(ConvergenceWarning, match="did not converge in 2 passes"):
        Logistic(max_iterations=2).fit(make_cases_df(spark, *make_noisy_cases(100)))


def test_naive_bayes_is_numerically_stable_for_extreme_inputs(spark):
    x, y = make_noisy_cases(200)
    scores = fit_predict_probabilities(
        GaussianBayes(), make_cases_df(spark, x, y), make_cases_df(spark, x * 1e8)
    )
    assert np.all((scores >= 0) & (scores <= 1))


@pytest.fixture(scope="module")
def fitted_set(spark):
    df = make_cases_df(spark, *make_noisy_cases(300))
    models = fit_models(make_fast_classifiers(), df)
    return df, models, models.transform(df).toArrow()


def test_soft_vote_averages_member_probabilities(fitted_set):
    scores = (
        fitted_set[2]
        .to_pandas()
        .pivot(index="stay_id", columns="model", values="probability")
    )
    assert scores["vote"].to_numpy() == pytest.approx(
        (scores["logistic"] + scores["boosted"]) / 2, abs=1e-15
    )


def test_fit_is_independent_of_row_order_and_partitioning(fitted_set):
    df, _, expected = fitted_set
    shuffled_df = df.repartition(7).sortWithinPartitions(desc("f3"))
    assert_same_rows(
        fit_models(make_fast_classifiers(), shuffled_df).transform(shuffled_df),
        expected,
        tolerance=1e-12,
    )


def test_fit_is_independent_of_block_and_branch_size(spark, fitted_set, monkeypatch):
    df, _, expected = fitted_set
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 64)
    actual_df = fit_models(
        make_fast_classifiers() | {"forest": RandomForest(trees=8)}, df
    ).transform(df)
    # The SVM stores its coordinates in single precision, so it needs a looser tolerance.
    for predicate, tolerance in [
        ("model IN ('forest', 'boosted', 'knn')", 0),
        ("model IN ('logistic', 'svm')", 1e-6),
    ]:
        assert_same_rows(
            actual_df.where(predicate),
            spark.createDataFrame(expected).where(predicate),
            tolerance,
        )


def test_loaded_model_scores_are_independent_of_column_order_labels_and_other_rows(
    spark, fitted_set, tmp_path
):
    df, models, expected = fitted_set
    models.save(str(tmp_path / "models"))
    loaded = ModelSet.load(str(tmp_path / "models"))

    subset_df = df.where("stay_id < 20").select(df.columns[::-1]).drop("aki_outcome")
    expected_df = spark.createDataFrame(expected).where("stay_id < 20").drop("label")
    assert_same_rows(
        loaded.transform(subset_df).drop("label"), expected_df, tolerance=1e-12
    )
    assert loaded.transform(df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="f2"):
        loaded.transform(df.drop("f2"))


def test_model_set_round_trips_mllib_model(spark, tmp_path):
    df = make_cases_df(spark, *make_noisy_cases(100))
    models = fit_models({"mllib": MLlibClassifier(LogisticRegression(maxIter=3))}, df)
    models.save(str(tmp_path / "models"))
    assert_same_rows(
        ModelSet.load(str(tmp_path / "models")).transform(df), models.transform(df)
    )


@pytest.mark.parametrize(
    ("x", "y"),
    [
        ([[0.5, 1]], [1]),
        ([[0, 1], [1, 1], [2, 1]], [0, 0, 0]),
        ([[1, 1]] * 8, [0, 1] * 4),
        ([[0, 0], [9, 9]], [0, 1]),
    ],
    ids=["one row", "one class", "equal rows", "separable"],
)
def test_degenerate_training_sets_produce_valid_probabilities(spark, x, y):
    df = make_cases_df(spark, np.array(x), np.array(y))
    scores = fit_models(make_fast_classifiers(), df).transform(df).collect()
    assert len(scores) == len(y) * len(make_fast_classifiers())
    assert all(0 <= row.probability <= 1 for row in scores)
    if len(set(y)) == 1:
        assert {row.prediction for row in scores} == set(y)


def test_rejects_invalid_training_data_and_hyperparameters(spark):
    with pytest.raises(ValueError, match="impute these features before fitting: f1"):
        Logistic().fit(
            make_cases_df(spark, np.array([[1, np.nan], [2, 3]]), np.array([0, 1]))
        )
    with pytest.raises(ValueError, match="must be 0 or 1"):
        Logistic().fit(make_cases_df(spark, np.eye(2), np.array([0, 2])))
    with pytest.raises(ValueError, match="no rows"):
        Logistic().fit(make_cases_df(spark, np.eye(2)).limit(0))
    with pytest.raises(ValueError, match="at least 1"):
        replace(BoostedTrees(), depth=0)

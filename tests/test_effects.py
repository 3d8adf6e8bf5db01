"""Test survival analysis and multiple imputation against reference implementations and known effects."""

import numpy as np
import pandas as pd
import pytest

from tests.by_hand import make_cases_df, sigmoid
from tests.support import collect_by_key, run_sql, list_scratch_dirs, sql_settings
from wardrisk.models import hazards
from wardrisk.operators import blocks
from wardrisk.plans import effects
from wardrisk.plans.effects_sql import SURVIVAL_TIMES_SQL
from wardrisk.preprocessing.multiple_imputation import MultipleImputer
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import StoredTable
from wardrisk.sources.tables import create_small_table


def reference_cox_fit(
    times: np.ndarray, events: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-penalised Cox coefficients and standard errors, recomputing the risk set for every event."""
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        gradient = weights.copy()
        hessian = np.eye(len(weights))
        for time, event_x in zip(times[events], x[events]):
            at_risk = x[times >= time]
            risk_scores = np.exp(at_risk @ weights)
            gradient += np.average(at_risk, axis=0, weights=risk_scores) - event_x
            hessian += np.cov(at_risk.T, aweights=risk_scores, ddof=0)
        weights -= np.linalg.solve(hessian, gradient)
    return weights, np.sqrt(np.diag(np.linalg.inv(hessian)))


def test_cox_fit_handles_ties_across_ranges_and_batches(spark, monkeypatch):
    monkeypatch.setattr(hazards, "RANGE_ROWS", 100)
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(60, 1, 900), rng.random(900) < 0.3, np.full(900, 0.1)]
    )
    times = np.floor(rng.exponential(2 / np.exp((x[:, 0] - 60) / 2 - x[:, 1])))
    events = rng.random(900) < 0.7
    assert np.mean(times == 0) > 1 / 3
    pdf = pd.DataFrame(
        {
            "id": range(900),
            "time": times,
            "event": events,
            "a": x[:, 0],
            "b": x[:, 1],
            "c": x[:, 2],
        }
    )
    dirs_before = list_scratch_dirs(spark)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        model = hazards.fit_hazards(spark.createDataFrame(pdf), "id", ["a", "b", "c"])
    weights, std_errors = reference_cox_fit(times, events, x)
    assert model.weights == pytest.approx(
        weights, abs=1e-9
    ) and model.std_errors == pytest.approx(std_errors, rel=1e-9)
    assert (
        model.weights[2],
        model.std_errors[2],
        model.n_patients,
        model.n_events,
    ) == (0, 1, 900, events.sum())
    assert list_scratch_dirs(spark) <= dirs_before


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 5, False, 2.0)], [(1, 0, True, 2.0)]],
    ids=["none", "censored", "one event"],
)
def test_cox_fit_depends_only_on_penalty_without_comparable_pairs(spark, rows):
    model = hazards.fit_hazards(
        create_small_table(spark, rows, "id int, time int, event boolean, a double"),
        "id",
        ["a"],
    )
    assert (*model.weights, *model.std_errors, model.n_patients) == (0, 1, len(rows))


def test_time_to_injury_matches_reference_cox_fit(spark, data_dir):
    patients = run_sql(SURVIVAL_TIMES_SQL, data_dir).to_pandas()
    times = patients.time.to_numpy()
    events = patients.event.to_numpy()
    covariates = patients.iloc[:, 2:]
    actual = effects.model_time_to_injury(spark, data_dir)
    actual = collect_by_key(
        actual, "term", "hazard_ratio", "std_error", "n_patients", "n_events"
    )
    assert list(actual) == list(covariates)
    for term, weight, std_error in zip(
        covariates, *reference_cox_fit(times, events, covariates.to_numpy(float))
    ):
        assert actual[term] == pytest.approx(
            (np.exp(weight), std_error, len(patients), events.sum()), rel=1e-8
        )


def make_cases_with_missing_values(
    n_rows: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return correlated features, a copy with label-dependent missing values, and the labels."""
    rng = np.random.default_rng(0)
    y = rng.random(n_rows) < 0.5
    x = (
        rng.normal(size=(n_rows, width))
        + rng.normal(size=(n_rows, 1))
        + y[:, None] * np.arange(1, width + 1) / width
    )
    return x, np.where(rng.random(x.shape) < 0.1 + 0.3 * y[:, None], np.nan, x), y


def collect_imputations(model, df) -> np.ndarray:
    """Return the imputed datasets as an array of shape (imputations, rows, features)."""
    imputed_pdf = (
        model.transform(df).orderBy("copy", "stay_id").toPandas().filter(regex="^f")
    )
    return imputed_pdf.to_numpy().reshape(len(model.chains), -1, imputed_pdf.shape[1])


def test_imputations_preserve_observed_values_and_recover_mean_and_covariance(spark):
    x, x_missing, y = make_cases_with_missing_values(8_000, 3)
    df = make_cases_df(spark, x_missing, y)
    imputations = collect_imputations(MultipleImputer(copies=2, sweeps=6).fit(df), df)
    assert np.array_equal(imputations[0] != imputations[1], np.isnan(x_missing))
    for imputed in imputations:
        assert np.array_equal(imputed[~np.isnan(x_missing)], x[~np.isnan(x_missing)])
        assert imputed.mean(axis=0) == pytest.approx(x.mean(axis=0), abs=0.05)
        assert np.cov(imputed.T, y) == pytest.approx(np.cov(x.T, y), abs=0.12)


def test_pooled_odds_ratios_match_rubins_rules_on_stored_imputations(
    spark, data_dir, tmp_path
):
    pooled = (
        effects.pool_multiple_imputations(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    imputations = (
        StoredTable(Location(spark, str(tmp_path / "completed_copies")))
        .read()
        .toPandas()
    )
    imputations = imputations.sort_values(["copy", "stay_id"])
    x = imputations[pooled.index].to_numpy(float).reshape(5, -1, len(pooled))
    observed = np.where(x[0] == x[1], x[0], np.nan)
    y = imputations.aki_outcome.to_numpy()[: x.shape[1]]
    stds = np.nanstd(observed, axis=0)
    penalty = np.diag([1.0] * len(pooled) + [0])
    weights, variances = np.zeros((2, 5, len(penalty)))
    for coef, variance, scaled in zip(
        weights, variances, (x - np.nanmean(observed, axis=0)) / np.fmax(stds, 1e-3)
    ):
        design = np.column_stack([scaled, np.ones(len(y))])
        for _ in range(20):
            risk = sigmoid(design @ coef)
            inverse_hessian = np.linalg.inv(
                (design.T * risk * (1 - risk)) @ design + penalty
            )
            coef -= inverse_hessian @ (design.T @ (risk - y) + penalty @ coef)
        variance[:] = np.diag(inverse_hessian)
    std_errors = np.sqrt(variances.mean(axis=0) + 1.2 * weights.var(axis=0, ddof=1))[
        :-1
    ]
    assert pooled.std_error.to_numpy() == pytest.approx(std_errors, rel=1e-6)
    assert pooled.odds_low.to_numpy() == pytest.approx(
        np.exp(weights.mean(axis=0)[:-1] - 1.96 * std_errors), rel=1e-6
    )
    assert pooled.n_imputed.tolist() == np.isnan(observed).sum(axis=0).tolist()
    assert (pooled.between_variance[pooled.n_imputed > 0] > 0).all()
    assert pooled.odds_low["creatinine_max"] > 1 > pooled.odds_high["urineoutput_24hr"]
    assert spark.read.csv(
        str(tmp_path / "copy_weights_csv"), header=True
    ).count() == 5 * len(pooled)

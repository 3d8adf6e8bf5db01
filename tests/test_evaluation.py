"""Test classification metrics, ROC curves and probability calibration."""

import math

import numpy as np
import pytest

from tests.by_hand import sigmoid
from tests.hospital import at
from tests.support import LARGE_DATA_CONF, collect_by_key, pairwise_auc, sql_settings
from wardrisk.models import calibration
from wardrisk.operators.metrics import (
    classification_metrics,
    metrics_by_cutoff,
    rank_models,
    soft_vote_from_log,
)
from wardrisk.operators.roc import estimate_auc, roc_auc, roc_curve
from wardrisk.plans import score_log
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import StoredTable
from wardrisk.sources.tables import create_small_table


def make_scores_df(spark, **models):
    """Build a scores DataFrame from a (negative scores, positive scores) pair for each model."""
    rows = [
        (name, label, float(score))
        for name in models
        for label in (0, 1)
        for score in models[name][label]
    ]
    return create_small_table(
        spark, rows, "model string, label int, probability double"
    )


def test_classification_metrics_from_confusion_counts(spark):
    counts = {
        ("good", 0, 0): 119,
        ("good", 0, 1): 20,
        ("good", 1, 0): 35,
        ("good", 1, 1): 70,
        ("timid", 1, 0): 3,
    }
    rows = [row for row, count in counts.items() for _ in range(count)] + [
        ("good", None, 1),
        ("unused", 1, None),
    ]
    metrics_df = classification_metrics(
        create_small_table(spark, rows, "model string, label int, prediction int")
    )
    assert collect_by_key(
        metrics_df, "model", "sensitivity", "specificity", "ppv", "npv", "accuracy"
    ) == {
        "good": pytest.approx((0.6667, 0.8561, 0.7778, 0.7727, 0.7746), abs=5e-5),
        "timid": (0, 0, 0, 0, 0),
    }


def test_auc_counts_ties_as_half_and_ranks_null_auc_last(spark):
    tied = ([0.1, 0.4, 0.5, math.nan], [0.4, 0.8, 0.9])
    scores_df = make_scores_df(
        spark, tied=tied, a=([], [1]), c=([0.0], [-0.0]), b=([1], [1])
    )
    assert collect_by_key(rank_models(roc_auc(scores_df)), "model", "auc", "rank") == {
        "tied": (7.5 / 9, 1),
        "b": (0.5, 2),
        "c": (0.5, 3),
        "a": (None, 4),
    }


def test_roc_curve_drops_intermediate_points(spark):
    scores_df = make_scores_df(
        spark,
        model=([0.1, 0.2, 0.3, 0.3], [0.6, 0.7, 0.8, 0.9]),
        one_class=([0.1, 0.2], []),
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        assert collect_by_key(
            roc_curve(scores_df), "point", "threshold", "fp", "tp"
        ) == dict(
            enumerate(
                [(None, 0, 0), (0.9, 0, 1), (0.6, 0, 4), (0.3, 2, 4), (0.1, 4, 4)]
            )
        )
        assert roc_curve(scores_df, drop_intermediate=False).count() == 8


def test_probability_equal_to_cutoff_is_predicted_negative(spark):
    cutoffs = np.arange(101) / 100
    scores_df = make_scores_df(spark, model=(cutoffs, np.nextafter(cutoffs[:-1], 1)))
    assert collect_by_key(
        metrics_by_cutoff(scores_df), "cutoff_percent", "fp", "tp"
    ) == {c: (100 - c, 100 - c) for c in range(101)}


def test_soft_vote_uses_latest_score_per_model(spark):
    log_rows = [
        ("a", 1, None, 0.25, at(2)),
        ("a", 1, 1, 0.9, at(1)),
        ("a", 1, 0, math.nan, at(3)),
        ("b", 1, 0, 0.5, at(0)),
        ("b", 1, 0, 0.9, None),
        ("c", 1, 0, 0.7, None),
        ("c", 1, 0, 0.75, None),
        ("a", 2, 0, 0.9, None),
    ]
    schema = "model string, stay_id bigint, label int, probability double, scored_at timestamp_ntz"
    log_df = create_small_table(spark, log_rows, schema)
    assert list(map(tuple, soft_vote_from_log(log_df, ["a", "b", "c"]).collect())) == [
        (1, 1, 0.5, 0)
    ]


def test_auc_estimate_is_accurate_for_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(0)
    logits_by_class = rng.normal(size=6000), rng.normal(1, size=4000)
    models = {
        "smooth": [sigmoid(logits) for logits in logits_by_class],
        "tied": [np.rint(sigmoid(logits) * 4) / 4 for logits in logits_by_class],
        "crowded": [sigmoid(logits - 500) for logits in logits_by_class],
        "few": [[0.1, 0.4, 0.5], [0.4, 0.8]],
    }
    estimates = collect_by_key(
        estimate_auc(make_scores_df(spark, **models, one_class=([0.5], []))),
        "model",
        "auc_estimate",
    )
    assert estimates.pop("one_class") is None
    for name, (negatives, positives) in models.items():
        labels = np.repeat([0, 1], [len(negatives), len(positives)])
        assert estimates[name] == pytest.approx(
            pairwise_auc(labels, np.concatenate([negatives, positives])), abs=0.005
        )


def test_approx_auc_matches_exact_auc_on_score_log(spark, data_dir):
    exact = collect_by_key(
        score_log.rank_models_by_auc(spark, data_dir),
        "model",
        "n_positive",
        "n_negative",
        "auc",
    )
    estimated = collect_by_key(
        score_log.approx_auc(spark, data_dir),
        "model",
        "n_positive",
        "n_negative",
        "auc_estimate",
    )
    assert estimated == {
        model: pytest.approx(values, abs=0.005) for model, values in exact.items()
    }


def test_platt_scaling_converges_and_has_zero_slope_for_degenerate_input(
    spark, monkeypatch
):
    monkeypatch.setattr(calibration, "MODELS_PER_BATCH", 3)
    rng = np.random.default_rng(0)
    models = {
        "overlapping": (rng.normal(size=300), rng.normal(2, size=100)),
        "separable": (1e6 + rng.random(30), 1e6 + 2 + rng.random(30)),
        "outlier": ([*rng.normal(size=200), -1e5], rng.normal(2, size=200)),
        "equal margins": ([0.1] * 3, [0.1] * 5),
        "one class": ([], [1, 2, 3]),
    }
    margins_df = make_scores_df(spark, **models).withColumnRenamed(
        "probability", "margin"
    )
    fitted = collect_by_key(
        calibration.fit_sigmoids(margins_df), "model", "slope", "intercept"
    )

    assert fitted["equal margins"][0] == fitted["one class"][0] == 0
    for name, (negatives, positives) in models.items():
        n_neg, n_pos = len(negatives), len(positives)
        margins, (slope, intercept) = (
            np.concatenate([negatives, positives]),
            fitted[name],
        )
        residuals = sigmoid(slope * margins + intercept) - np.repeat(
            [1 / (n_neg + 2), (n_pos + 1) / (n_pos + 2)], [n_neg, n_pos]
        )
        assert (
            residuals.sum(),
            residuals @ (margins - margins.mean()) / (1 + margins.std()),
        ) == pytest.approx((0, 0), abs=1e-6)


def test_calibrate_margins_stores_a_probability_for_every_margin(
    spark, data_dir, tmp_path
):
    fitted_df = score_log.calibrate_margins(spark, data_dir, str(tmp_path))
    sigmoids = collect_by_key(fitted_df, "model", "slope", "probability_at_zero")
    stored_rows = (
        StoredTable(Location(spark, str(tmp_path / "calibrated_scores")))
        .read()
        .collect()
    )
    assert any(row.label is None for row in stored_rows)
    for row in stored_rows:
        slope, probability_at_zero = sigmoids[row.model]
        intercept = math.log(probability_at_zero / (1 - probability_at_zero))
        assert row.calibrated_probability == pytest.approx(
            sigmoid(slope * row.margin + intercept)
        )

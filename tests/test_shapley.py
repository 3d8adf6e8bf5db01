"""Test Shapley values against a brute-force computation from their definition."""

from itertools import permutations

import numpy as np
import pytest

from tests.by_hand import make_cases_df
from wardrisk.estimators import ColumnRoles
from wardrisk.models import BoostedTrees
from wardrisk.models.base import TrainingSet
from wardrisk.models.shapley import explain


def test_shapley_values_equal_mean_marginal_contributions_over_all_permutations(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4)) * [1, 1, 1, 0]
    cases = rng.normal(size=(12, 4))
    x[:, 1] += x[:, 0]
    with TrainingSet(
        make_cases_df(spark, x, np.abs(x[:, 0]) + x[:, 1] * x[:, 2] > 1), ColumnRoles()
    ) as training_set:
        model = BoostedTrees(trees=4, depth=3, rate=0.5, min_leaf=25).fit_on(
            training_set
        )
        rows = (
            explain(model, training_set.blocks, make_cases_df(spark, cases))
            .orderBy("stay_id")
            .collect()
        )

    for case, row in zip(cases, rows, strict=True):
        expected = np.zeros(4)
        for permutation in permutations(range(4)):
            coalition_inputs = (
                np.where(np.isin(range(4), permutation[:size]), case, x)
                for size in range(5)
            )
            coalition_values = [
                model.staged_margins(inputs)[-1].mean() for inputs in coalition_inputs
            ]
            expected[list(permutation)] += np.diff(coalition_values) / 24
        assert (
            row.contributions == pytest.approx(expected, abs=1e-12)
            and row.contributions[3] == 0
        )
        assert row.base_log_odds == pytest.approx(coalition_values[0])

"""Weak supervision: a label model fitted to labeling function votes, and a classifier trained on its soft labels.

Both are fitted on bounded-size summaries collected from Spark, and produce constants for column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts per entity kind: a labeling function is correct in 16 of 20 votes, and 5 of 10 spans are PII.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20
PRIOR_POSITIVE, PRIOR_SPANS = 5, 10
# Duplicates repeat a span's votes many times, so estimates are clipped to avoid overconfidence. At the lower bounds,
# a single unopposed vote still determines the label, even for a kind with no positive spans in the corpus.
RELIABILITY_RANGE = (0.7, 0.99)
PREVALENCE_RANGE = (0.4, 0.9)

TOLERANCE = 1e-7
MAX_STEPS = 2000


@dataclass(frozen=True)
class LabelModel:
    """Per entity kind: each labeling function's accuracy when it does not abstain, and the positive class prior."""

    reliabilities: np.ndarray
    prevalences: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_kinds: int
    ) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on the count of each (kind, vote pattern) pair."""
        counts_by_kind = counts * (kinds == np.arange(n_kinds)[:, None])
        reliabilities = np.full((n_kinds, votes.shape[1]), PRIOR_RIGHT / PRIOR_VOTES)
        model = cls(reliabilities, np.full(n_kinds, PRIOR_POSITIVE / PRIOR_SPANS))
        for _ in range(MAX_STEPS):
            positive_counts = counts_by_kind * model.posterior(kinds, votes)
            correct_counts = positive_counts @ (votes > 0) + (
                counts_by_kind - positive_counts
            ) @ (votes < 0)
            reliabilities = (correct_counts + PRIOR_RIGHT) / (
                counts_by_kind @ (votes != 0) + PRIOR_VOTES
            )
            prevalences = (positive_counts.sum(axis=1) + PRIOR_POSITIVE) / (
                counts_by_kind.sum(axis=1) + PRIOR_SPANS
            )
            prev_model = model
            model = cls(
                reliabilities.clip(*RELIABILITY_RANGE),
                prevalences.clip(*PREVALENCE_RANGE),
            )
            if np.abs(model.log_odds() - prev_model.log_odds()).max() < TOLERANCE:
                break
        return model

    def log_odds(self) -> np.ndarray:
        """Return one row per kind: the log-odds weight of each labeling function, followed by the prior log-odds."""
        probabilities = np.column_stack([self.reliabilities, self.prevalences])
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.vecdot(
                self.log_odds()[kinds], np.column_stack([votes, np.ones(len(votes))])
            )
        )


def fit_logistic(
    feature_indices: np.ndarray,
    targets: np.ndarray,
    prior: Sequence[float],
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on soft targets and return its weights, L2-regularised towards ``prior``.

    Each row of ``feature_indices`` lists the weights that sum to one example's logit. Uses Nesterov accelerated
    gradient descent, where each weight's step size is the inverse of an upper bound on its curvature.
    """
    prior = np.asarray(prior)
    n_active = feature_indices.shape[1]
    curvature = (
        np.bincount(feature_indices.ravel(), minlength=len(prior)) * n_active / 4
        + penalty
    )
    weights = lookahead = prior
    for step in range(MAX_STEPS):
        errors = _sigmoid(lookahead[feature_indices].sum(axis=1)) - targets
        gradient = np.bincount(
            feature_indices.ravel(), np.repeat(errors, n_active), len(prior)
        ) + penalty * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

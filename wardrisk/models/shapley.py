"""Exact interventional Shapley values for a boosted model's log-odds, computed against a full background table.

The value of a feature coalition is the mean log-odds of the background rows after those features are replaced with the
case's values (Lundberg et al., 2020). Whether such a hybrid row reaches a leaf depends only on which split conditions
on the leaf's path the case and the background row each satisfy. One pass therefore counts these patterns over the
background, and a case is explained by looking up its own pattern for each leaf. Cases are never joined to the
background rows.
"""

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from wardrisk.functions.arrays import feature_array, to_matrix
from wardrisk.models.boosting import BoostedModel
from wardrisk.models.gradient_trees import FullTrees
from wardrisk.operators.blocks import Block, Blocks, Summary

# The cost per tree grows eightfold with each level.
MAX_EXPLAINED_DEPTH = 6


def explain(model: BoostedModel, background: Blocks, cases_df: DataFrame) -> DataFrame:
    """Add ``base_log_odds`` and per-feature ``contributions``, which together sum to each case's log-odds."""
    paths = _LeafPaths(model.trees)
    binning = model.binning
    n_features = len(model.features)
    leaves = np.arange(paths.n_leaves)

    def count_patterns(block: Block) -> Summary:
        flat_indices = (
            patterns + leaves * len(leaves)
            for patterns in paths.patterns(binning.apply(block["x"]))
        )
        return {
            "counts": np.array(
                [
                    np.bincount(idx.ravel(), minlength=len(leaves) ** 2)
                    for idx in flat_indices
                ]
            )
        }

    frequencies = (
        background.total(count_patterns)["counts"].reshape(-1, len(leaves), len(leaves))
        / background.n_rows
    )
    attributions = paths.credits(frequencies * model.trees.value[:, :, None])

    @arrow_udf("array<double>")
    def compute_contributions(rows: pa.Array) -> pa.Array:
        totals = np.zeros((len(rows), n_features))
        for tree, patterns in enumerate(
            paths.patterns(binning.apply(to_matrix(rows, n_features)))
        ):
            split_attributions = attributions[tree, leaves, patterns].reshape(
                len(rows), -1
            )
            for feature, attribution in zip(
                paths.feature[tree].ravel(), split_attributions.T
            ):
                totals[:, feature] += attribution
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * n_features, totals.ravel()
        )

    base_log_odds = model.start + float(
        (frequencies[:, :, -1] * model.trees.value).sum()
    )
    contributions = compute_contributions(expr(feature_array(model.features)))
    return cases_df.withColumns(
        {"base_log_odds": lit(base_log_odds), "contributions": contributions}
    )


class _LeafPaths:
    """The split conditions on each root-to-leaf path, with shape (trees, leaves, levels).

    A pattern is a bitmask in which bit i is set if a row satisfies condition i.
    """

    def __init__(self, trees: FullTrees) -> None:
        self.n_leaves = trees.value.shape[1]
        self.depth = self.n_leaves.bit_length() - 1
        if self.depth > MAX_EXPLAINED_DEPTH:
            raise ValueError(
                f"only trees of depth {MAX_EXPLAINED_DEPTH} or less can be explained"
            )
        children = (
            np.arange(self.n_leaves, 2 * self.n_leaves)[:, None]
            >> np.arange(self.depth)[::-1]
        )
        self.feature = trees.feature[:, children // 2]
        self._threshold = trees.threshold[:, children // 2]
        self._goes_right, self._bits = children % 2 == 1, 1 << np.arange(self.depth)

    def patterns(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (rows, leaves) array of patterns for each tree."""
        for feature, threshold in zip(self.feature, self._threshold):
            yield ((bins[:, feature] > threshold) == self._goes_right) @ self._bits

    def credits(self, weighted_values: np.ndarray) -> np.ndarray:
        """Build the attribution lookup table, with shape (trees, leaves, case patterns, levels).

        ``weighted_values`` holds each leaf's value times the frequency of each background pattern.

        A hybrid row reaches the leaf if the coalition includes every feature that only the case satisfies (required)
        and none that only the background row satisfies (excluded). In a feature permutation, a required feature
        contributes positively when it is the last required one and precedes all excluded ones. An excluded feature
        contributes negatively when it is the first excluded one and follows all required ones. A feature that appears
        more than once on a path gets its attribution at its first split.
        """
        factorials = np.array(
            [factorial(count) for count in range(self.depth + 1)], float
        )
        attributions = np.zeros((*weighted_values.shape, self.depth))
        for tree, leaf in np.ndindex(weighted_values.shape[:2]):
            features, levels = np.unique(self.feature[tree, leaf], return_index=True)
            feature_masks = (features[:, None] == self.feature[tree, leaf]) @ self._bits
            satisfied = (
                np.arange(self.n_leaves)[:, None] & feature_masks == feature_masks
            )
            required = satisfied[:, None] & ~satisfied
            excluded = ~satisfied[:, None] & satisfied
            n_required = required.sum(axis=2, keepdims=True)
            n_excluded = excluded.sum(axis=2, keepdims=True)
            positive_terms = (
                required * factorials[n_required - 1] * factorials[n_excluded]
            )
            negative_terms = (
                excluded * factorials[n_required] * factorials[n_excluded - 1]
            )
            reachable = (satisfied[:, None] | satisfied).all(axis=2, keepdims=True)
            weights = (
                reachable
                * (positive_terms - negative_terms)
                / factorials[n_required + n_excluded]
            )
            attributions[tree, leaf][:, levels] = np.einsum(
                "crf,r->cf", weights, weighted_values[tree, leaf]
            )
        return attributions

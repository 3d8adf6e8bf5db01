"""Gradient-boosted trees with log loss.

MLlib's ``GBTClassifier`` has neither second-order splits nor Newton leaf values, and fits one model at a time.
This implementation bins features once, to one byte each, and shares data passes across hyperparameters and folds.
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import batched, product
from math import ceil

import numpy as np
from pyspark.sql import DataFrame

from wardrisk.concurrency import run_concurrently
from wardrisk.functions.numbers import sigmoid
from wardrisk.models.base import (
    NO_FOLD,
    Classifier,
    FittedFolds,
    RiskModel,
    TrainingSet,
)
from wardrisk.models.boosting_passes import fit_boosted_trees
from wardrisk.models.boosting_rows import BoostingRows, FitSpecs
from wardrisk.models.gradient_trees import FullTrees, TreeConstraints, SplitSearch
from wardrisk.models.numerics import expit
from wardrisk.models.trees import MAX_BINS, Binning, TreeModel
from wardrisk.operators.blocks import Block, Summary

MAX_DEPTH = 12

# Maximum number of fits that share data passes. Each block stores one margin per row per fit.
FITS_PER_BATCH = 128


@dataclass(eq=False)
class BoostedTrees(Classifier):
    """Gradient-boosted tree classifier, initialised with the log-odds of the training labels.

    A leaf's value is ``-rate * G / (H + l2)``, where ``G`` and ``H`` are the summed gradients and hessians.
    Splits maximise the gain in ``G^2 / rows``, as in classic gradient boosting (Friedman, 2001), or with
    ``second_order`` in ``G^2 / (H + l2)`` (Chen and Guestrin, 2016). Each child needs at least ``min_leaf`` rows and
    a hessian sum of ``min_hessian``. Trees grow leaf-wise (best-first) up to ``max_leaves`` (Ke et al., 2017). There
    is no row or feature subsampling, so training is deterministic.
    """

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    min_leaf: int = 1
    second_order: bool = False
    l2: float = 0.0
    min_hessian: float = 0.0
    max_leaves: int = 2**MAX_DEPTH
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        super().__post_init__()
        if min(self.trees, self.depth, self.min_leaf, self.max_leaves) < 1:
            raise ValueError("trees, depth, min_leaf and max_leaves must be at least 1")
        if self.depth > MAX_DEPTH:
            raise ValueError(f"boosted trees may be at most {MAX_DEPTH} deep")

    def fit_on(self, data: TrainingSet) -> RiskModel:
        return self.fit_together([self], [NO_FOLD], data)[self, NO_FOLD]

    @classmethod
    def fit_together(
        cls,
        classifiers: Sequence[BoostedTrees],
        folds: Sequence[int],
        data: TrainingSet,
    ) -> FittedFolds:
        """Fit each classifier per held-out fold, sharing data passes.

        Bins are computed from each fit's own training rows, so the model matches a standalone fit on those rows.
        """
        spark = data.df.sparkSession
        binning_keys = list(product({clf.max_bins for clf in classifiers}, folds))
        binnings = dict(
            zip(
                binning_keys,
                run_concurrently(
                    spark, lambda key: Binning.fit(data.blocks, *key), binning_keys
                ),
            )
        )

        def fit_batch(batch: Sequence[tuple[BoostedTrees, int]]) -> FittedFolds:
            return dict(zip(batch, _fit_batch(batch, data, binnings)))

        return dict(
            ChainMap(
                *run_concurrently(
                    spark,
                    fit_batch,
                    _split_into_batches(list(product(classifiers, folds))),
                )
            )
        )


@dataclass(eq=False)
class BoostedModel(TreeModel):
    start: float
    trees: FullTrees
    gains: np.ndarray

    def staged_margins(self, x: np.ndarray) -> np.ndarray:
        """Return the cumulative log-odds after each boosting round, with shape (n_trees, n_rows)."""
        return self.start + np.cumsum(self.trees.predict(self.binning.apply(x)), axis=0)

    def _impurity_decrease(self) -> np.ndarray:
        return self.gains

    def _add_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability",
            sigmoid(self._score_batches(df, lambda x: self.staged_margins(x)[-1])),
        )


def staged_fold_scores(
    candidates: Sequence[BoostedTrees], data: TrainingSet, n_folds: int
) -> DataFrame:
    """Return each candidate's out-of-fold predictions as (candidate, fold, label, probability) rows.

    Candidates that differ only in their number of trees share one fit and are scored from its staged predictions.
    """
    stages_by_params = defaultdict(list)
    for candidate_idx, candidate in enumerate(candidates):
        stages_by_params[astuple(replace(candidate, trees=1))].append(
            (candidate.trees, candidate_idx)
        )
    stages_by_classifier = {
        candidates[max(stages)[1]]: stages for stages in stages_by_params.values()
    }
    fitted_models = BoostedTrees.fit_together(
        list(stages_by_classifier), range(n_folds), data
    )
    # Safe to broadcast: model size depends only on the hyperparameters.
    broadcast_models = data.df.sparkSession.sparkContext.broadcast(
        [
            (model, fold, stages_by_classifier[classifier])
            for (classifier, fold), model in fitted_models.items()
        ]
    )

    def score_block(block: Block) -> Iterator[dict]:
        for model, fold, stages in broadcast_models.value:
            is_held_out = block["fold"] == fold
            margins = model.staged_margins(block["x"][is_held_out])
            labels = block["y"][is_held_out].astype(np.int32)
            for n_trees, candidate_idx in stages:
                key_columns = {
                    "candidate": np.full_like(labels, candidate_idx),
                    "fold": np.full_like(labels, fold),
                }
                yield key_columns | {
                    "label": labels,
                    "probability": expit(margins[n_trees - 1]),
                }

    return data.blocks.to_frame(
        score_block, "candidate int, fold int, label int, probability double"
    )


def _split_into_batches(
    fits: Sequence[tuple[BoostedTrees, int]],
) -> Iterator[Sequence[tuple[BoostedTrees, int]]]:
    """Split fits into evenly sized batches of similar tree depth, regardless of the row count."""
    batch_size = ceil(len(fits) / ceil(len(fits) / FITS_PER_BATCH))
    return batched(sorted(fits, key=lambda fit: -fit[0].depth), batch_size)


def _fit_batch(
    fits: Sequence[tuple[BoostedTrees, int]],
    data: TrainingSet,
    binnings: Mapping[tuple[int, int], Binning],
) -> list[BoostedModel]:
    def get_param_values(name: str) -> np.ndarray:
        return np.array([getattr(classifier, name) for classifier, _ in fits])

    held_out_folds = np.array([fold for _, fold in fits])

    def count_classes(block: Block) -> Summary:
        is_train = block["fold"] != held_out_folds[:, None]
        return {
            "sizes": np.array(
                [(is_train & (block["y"] == label)).sum(axis=1) for label in (0, 1)]
            )
        }

    # Clamp the counts so the log-odds stay finite if a class is absent.
    negatives, positives = np.maximum(data.blocks.total(count_classes)["sizes"], 1e-6)
    base_margins = np.log(positives / negatives)

    binning_keys = list(
        dict.fromkeys((classifier.max_bins, fold) for classifier, fold in fits)
    )
    batch_binnings = [binnings[key] for key in binning_keys]
    binning_indices = np.array(
        [binning_keys.index((classifier.max_bins, fold)) for classifier, fold in fits]
    )
    bin_offsets = np.cumsum(
        [
            0,
            *np.max(
                [
                    [len(cuts) + 1 for cuts in binning.cuts]
                    for binning in batch_binnings
                ],
                axis=0,
            ),
        ]
    )

    split_search = SplitSearch(
        TreeConstraints(*map(get_param_values, TreeConstraints._fields)), bin_offsets
    )
    with BoostingRows(
        data.blocks,
        batch_binnings,
        FitSpecs(binning_indices, held_out_folds, base_margins),
    ) as rows:
        rounds, gains = fit_boosted_trees(rows, split_search, get_param_values("trees"))
    trees = (
        FullTrees.gather(rounds[:n_trees], fit_idx)
        for fit_idx, n_trees in enumerate(get_param_values("trees"))
    )
    return [
        BoostedModel(data.features, batch_binnings[binning_idx], *model_args)
        for binning_idx, *model_args in zip(
            binning_indices, base_margins.tolist(), trees, gains
        )
    ]

"""Multiple imputation by chained equations (MICE; Rubin, 1987; van Buuren, 2018).

Regression weights are sampled from their posterior, and each missing value is imputed as the prediction plus noise. The
noise is derived from a hash of the row key, so task retries are deterministic. It is also treated as an extra column,
which keeps the imputation linear. One pass over the data can therefore fit several regressions, as in ``imputation``,
for all imputed copies at once.

Copies differ only in their imputed values, so a block stores the observed values once and a task materializes one copy
at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    var_samp,
)

from wardrisk.estimators import Fitted, Learner, Saved, require_features
from wardrisk.functions.arrays import feature_array, to_matrix
from wardrisk.operators.blocks import Block, Blocks, Summary
from wardrisk.operators.parcels import hash_keys, group_indices_by_value
from wardrisk.preprocessing.imputation import fill_in_grams, ridge_posterior
from wardrisk.workspace import ship_package

# Each pass aggregates one Gram matrix per copy and per missingness pattern over this many features.
REGRESSIONS_PER_PASS = 5


@dataclass(frozen=True)
class ImputationDraw(Saved):
    """Sampled regression that imputes one centred column from all centred columns and an intercept.

    Gaussian noise seeded by ``stream`` and scaled by ``noise`` is added to each prediction.
    """

    column: int
    weights: np.ndarray
    noise: float
    stream: int


@dataclass(eq=False)
class MultipleImputer(Learner):
    """MICE estimator that runs one independent chain per imputed copy.

    Each chain starts from mean imputation and iterates over the incomplete features, fewest missing values first.

    The label is included as a predictor, which is required for unbiased estimates of its associations. The imputed
    copies therefore leak the label: use them for statistical analysis of these rows, not for prediction.
    """

    copies: int = 5
    sweeps: int = 10
    seed: int = 42

    def _fit(self, df: DataFrame) -> Fitted:
        columns, chains = [*self.roles.features(df), self.roles.label], [
            [] for _ in range(self.copies)
        ]
        rng = np.random.default_rng(self.seed)
        with Blocks.of(df, self.roles.key, columns) as blocks:
            n_missing, sums = blocks.total(_summarize_missing).values()
            means = sums / np.maximum(blocks.n_rows - n_missing, 1)
            visit_order = [
                int(i)
                for i in np.argsort(n_missing, kind="stable")
                if 0 < n_missing[i] < blocks.n_rows
            ]
            blocks.update(partial(_start, means=means, n_copies=self.copies))
            for _ in range(self.sweeps if visit_order else 0):
                sweeps = _draw_sweeps(
                    blocks, visit_order, len(columns), self.copies, rng
                )
                chains = [chain + sweep for chain, sweep in zip(chains, sweeps)]
                blocks.update(partial(_apply_draws, chains=sweeps))
        return MultipleImputerModel(columns, self.roles.key, means, chains)


@dataclass(eq=False)
class MultipleImputerModel(Fitted):
    """Outputs each row once per ``copy`` (1-based) with missing values imputed. Observed values are unchanged."""

    columns: list[str]
    key: str
    means: np.ndarray
    chains: list[list[ImputationDraw]]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_features(df, self.columns)
        ship_package(df.sparkSession)
        means = self.means
        chains = self.chains
        width = len(self.columns)

        @arrow_udf("array<double>")
        def impute(keys: pa.Array, rows: pa.Array) -> pa.Array:
            x = to_matrix(rows, width)
            block = _start({"key": keys.to_numpy(), "x": x}, means, len(chains))
            imputed = x[:, None].repeat(len(chains), axis=1)
            for copy_idx, values in enumerate(_iter_imputed_matrices(block, chains)):
                np.add(
                    values[:, :-1], means, out=imputed[:, copy_idx], where=block["gaps"]
                )
            return pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * len(chains) * width,
                imputed.ravel(),
            )

        imputed_df = df.withColumn(
            "_filled", impute(self.key, expr(feature_array(self.columns)))
        )
        exploded_df = imputed_df.withColumn(
            "copy", explode(sequence(lit(1), lit(len(chains))))
        )
        features = {
            name: expr(f"_filled[(copy - 1) * {width} + {i}]")
            for i, name in enumerate(self.columns[:-1])
        }
        return exploded_df.withColumns(features).drop("_filled")


def pool_estimates(estimates: DataFrame, by: str) -> DataFrame:
    """Pool ``coefficient`` and ``variance`` across imputed copies using Rubin's rules."""
    pooled = estimates.groupBy(by).agg(
        avg("coefficient").alias("coefficient"),
        avg("variance").alias("within_variance"),
        var_samp("coefficient").alias("between_variance"),
        count("*").alias("copies"),
    )
    total_variance = col("within_variance") + (1 + 1 / col("copies")) * col(
        "between_variance"
    )
    return pooled.withColumn("std_error", sqrt(total_variance)).drop("copies")


def _draw_sweeps(
    blocks: Blocks,
    visit_order: Sequence[int],
    width: int,
    n_copies: int,
    rng: np.random.Generator,
) -> list[list[ImputationDraw]]:
    """Sample one draw per incomplete feature for each copy, conditioning on the values imputed by earlier draws."""
    sweeps: list[list[ImputationDraw]] = [[] for _ in range(n_copies)]
    for columns in batched(visit_order, REGRESSIONS_PER_PASS):
        streams = rng.integers(1 << 62, size=(n_copies, len(columns))).tolist()
        compute_grams = partial(
            _gram_matrices_by_pattern, earlier=sweeps, columns=columns, streams=streams
        )
        n_bytes = 8 * n_copies * (width + 1 + len(columns)) ** 2 << len(columns)
        grams_by_copy = blocks.total(compute_grams, n_bytes=max(n_bytes, 1))["grams"]
        for sweep, grams, copy_streams in zip(sweeps, grams_by_copy, streams):
            for bit, (column, stream) in enumerate(zip(columns, copy_streams)):
                is_missing = (np.arange(len(grams)) >> bit & 1).astype(bool)
                posterior = ridge_posterior(
                    grams[~is_missing].sum(axis=0)[: -len(columns), : -len(columns)],
                    column,
                )
                draw = ImputationDraw(
                    column, posterior.draw_weights(rng), posterior.noise, stream
                )
                augmented_weights = np.append(
                    draw.weights, draw.noise * (np.arange(len(columns)) == bit)
                )
                fill_in_grams(grams, is_missing, column, augmented_weights)
                sweep.append(draw)
    return sweeps


def _summarize_missing(block: Block) -> Summary:
    return {
        "gaps": np.isnan(block["x"]).sum(axis=0),
        "sums": np.nansum(block["x"], axis=0),
    }


def _start(block: Block, means: np.ndarray, n_copies: int) -> Block:
    is_missing = np.isnan(block["x"])
    centred = np.column_stack(
        [np.where(is_missing, 0, block["x"] - means), np.ones(len(is_missing))]
    )
    return {
        "key": block["key"],
        "gaps": is_missing,
        "centred": centred,
        "fills": np.zeros((n_copies, is_missing.sum())),
    }


def _apply_draws(block: Block, chains: Sequence[Sequence[ImputationDraw]]) -> Block:
    return block | {
        "fills": np.array(
            [
                values[:, :-1][block["gaps"]]
                for values in _iter_imputed_matrices(block, chains)
            ]
        )
    }


def _iter_imputed_matrices(
    block: Block, chains: Sequence[Sequence[ImputationDraw]]
) -> Iterator[np.ndarray]:
    """Yield each copy's centred matrix, with its chain's draws applied on top of its stored imputed values."""
    missing_cells = np.nonzero(block["gaps"])
    missing_rows = [np.flatnonzero(mask) for mask in block["gaps"].T]
    for imputed_values, chain in zip(block["fills"], chains):
        values = block["centred"].copy()
        values[missing_cells] = imputed_values
        for draw in chain:
            rows = missing_rows[draw.column]
            predicted = np.einsum("ij,j->i", values.take(rows, axis=0), draw.weights)
            values[rows, draw.column] = predicted + draw.noise * _hash_to_normal(
                block["key"][rows], draw.stream
            )
        yield values


def _gram_matrices_by_pattern(
    block: Block,
    earlier: Sequence[Sequence[ImputationDraw]],
    columns: Sequence[int],
    streams: Sequence[Sequence[int]],
) -> Summary:
    """Compute Gram matrices indexed by copy and missingness pattern.

    Bit i of a pattern is set when ``columns[i]`` is missing. A noise column for each of ``columns`` is appended after
    the data columns.
    """
    rows_by_pattern = list(
        group_indices_by_value(
            block["gaps"][:, columns] @ (1 << np.arange(len(columns)))
        )
    )
    width = block["centred"].shape[1] + len(columns)
    grams = np.zeros((len(earlier), 1 << len(columns), width, width))
    for copy_grams, values, copy_streams in zip(
        grams, _iter_imputed_matrices(block, earlier), streams
    ):
        augmented = np.column_stack(
            [
                values,
                *(_hash_to_normal(block["key"], stream) for stream in copy_streams),
            ]
        )
        for pattern, rows in rows_by_pattern:
            pattern_values = augmented.take(rows, axis=0)
            copy_grams[pattern] = pattern_values.T @ pattern_values
    return {"grams": grams}


def _hash_to_normal(keys: np.ndarray, stream: int) -> np.ndarray:
    """Map each key to a standard normal value by applying the Box-Muller transform to the two halves of its hash."""
    hashes = hash_keys(hash_keys(keys) ^ np.uint64(stream))
    return np.sqrt(-2 * np.log(((hashes >> 32) + 0.5) / 2**32)) * np.cos(
        2 * np.pi * (hashes & 0xFFFFFFFF) / 2**32
    )

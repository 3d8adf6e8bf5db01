"""Naive reference implementations used to validate the distributed algorithms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_cases_df(
    spark: SparkSession, x: np.ndarray, y: np.ndarray | None = None
) -> DataFrame:
    """Build a cases DataFrame from a matrix, with the row index as stay_id and features named f0, f1, etc."""
    labels = np.zeros(len(x)) if y is None else y
    features = {
        f"f{i}": np.asarray(column, float) for i, column in enumerate(np.transpose(x))
    }
    return spark.createDataFrame(
        pa.table(
            {"stay_id": np.arange(len(x)), "aki_outcome": np.int32(labels), **features}
        )
    )


def collect_as_numpy(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect columns ordered by stay_id, as a 1-D array for one column or a 2-D array for several."""
    values = df.orderBy("stay_id").select(*columns).toArrow().to_pandas().to_numpy()
    return values[:, 0] if len(columns) == 1 else values


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def reference_bayesian_ridge(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the Bayesian ridge weights and intercept, inverting the posterior precision on every iteration."""
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    noise_precision, prior_precision, prev_weights = (
        1 / (y.var() + np.finfo(float).eps),
        1.0,
        np.inf,
    )

    def compute_posterior() -> tuple[np.ndarray, np.ndarray]:
        covariance = np.linalg.inv(
            noise_precision * x_centred.T @ x_centred
            + prior_precision * np.eye(x.shape[1])
        )
        return noise_precision * covariance @ x_centred.T @ y_centred, covariance

    for _ in range(300):
        weights, covariance = compute_posterior()
        effective_dof = x.shape[1] - prior_precision * np.trace(covariance)
        prior_precision = (effective_dof + 2e-6) / (np.sum(weights**2) + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y_centred - x_centred @ weights) ** 2) + 2e-6
        )
        if np.abs(weights - prev_weights).sum() < 1e-3:
            break
        prev_weights = weights
    weights, _ = compute_posterior()
    return weights, y.mean() - x.mean(axis=0) @ weights


def reference_chained_imputation(
    x_train: np.ndarray, x_test: np.ndarray | None = None, tolerance: float = 1e-3
) -> np.ndarray:
    """Return ``x_train`` stacked on ``x_test``, with missing values imputed by regressions fitted on ``x_train``."""
    x = x_train if x_test is None else np.vstack([x_train, x_test])
    missing, n = np.isnan(x), len(x_train)
    imputed = np.where(missing, np.nanmean(x_train, axis=0), x)
    incomplete_cols = [
        col
        for col in np.argsort(missing[:n].sum(axis=0), kind="stable")
        if missing[:n, col].any()
    ]
    for _ in range(10):
        previous = imputed.copy()
        for col in incomplete_cols:
            predictors = np.delete(imputed, col, axis=1)
            observed = np.flatnonzero(~missing[:n, col])
            weights, intercept = reference_bayesian_ridge(
                predictors[observed], x[observed, col]
            )
            imputed[missing[:, col], col] = (
                predictors[missing[:, col]] @ weights + intercept
            )
        if np.abs(imputed - previous)[:n].sum(axis=1).max() < tolerance * np.nanmax(
            np.abs(x_train)
        ):
            break
    return imputed


def reference_boosting_probabilities(
    x: np.ndarray, y: np.ndarray, params
) -> np.ndarray:
    """Return training probabilities from gradient boosting with exact split search and leaf-wise tree growth."""
    margins = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - y, probabilities * (1 - probabilities)
        leaves = [(0, np.arange(len(y)))]
        while len(leaves) < (params.max_leaves or len(y)):
            candidates = [
                (*split, leaf_idx)
                for leaf_idx, (depth, rows) in enumerate(leaves)
                if depth < params.depth
                for split in _valid_splits(x, rows, gradients, hessians, params)
            ]
            gain, left, right, leaf_idx = max(
                candidates, key=lambda c: round(c[0], 9), default=(0, None, None, None)
            )
            if gain < 1e-9:
                break
            depth, _ = leaves.pop(leaf_idx)
            leaves += [(depth + 1, left), (depth + 1, right)]
        for _, rows in leaves:
            margins[rows] -= (
                params.rate * gradients[rows].sum() / (hessians[rows].sum() + params.l2)
            )
    return sigmoid(margins)


def _valid_splits(x, rows, gradients, hessians, params):
    def score(node_rows):
        weight = hessians[node_rows].sum() if params.second_order else len(node_rows)
        return gradients[node_rows].sum() ** 2 / (weight + params.l2)

    for values in x[rows].T:
        for threshold in np.unique(values)[:-1]:
            children = rows[values <= threshold], rows[values > threshold]
            if all(
                len(child) >= params.min_leaf
                and hessians[child].sum() >= params.min_hessian
                for child in children
            ):
                yield score(children[0]) + score(children[1]) - score(rows), *children


def reference_svm_margins(kernel: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the training margins of an SVM with C = 1, solving the dual by SMO on the maximal violating pair."""
    signs = 2.0 * y - 1
    coefficients = np.zeros(len(y))
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    while True:
        gradients = signs - kernel @ coefficients
        up = np.argmax(np.where(coefficients < upper, gradients, -np.inf))
        down = np.argmin(np.where(coefficients > lower, gradients, np.inf))
        if gradients[up] - gradients[down] < 1e-6:
            return kernel @ coefficients + (gradients[up] + gradients[down]) / 2
        unclipped_step = (gradients[up] - gradients[down]) / (2 - 2 * kernel[up, down])
        step = min(
            unclipped_step,
            upper[up] - coefficients[up],
            coefficients[down] - lower[down],
        )
        coefficients[up] += step
        coefficients[down] -= step


def brute_force_knn(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbours, breaking ties by lowest index."""
    distances = np.array(
        [np.sqrt(np.square(points - query).sum(axis=1)) for query in queries]
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)

"""Numerical utilities shared by several models."""

import warnings
from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Takes one trial point per problem and returns the losses, gradients and Hessians at those points.
Objective = Callable[[np.ndarray], Sequence[np.ndarray]]

# Maximum number of elements in an intermediate matrix.
MATRIX_CELLS = 2_000_000


class ConvergenceWarning(RuntimeWarning):
    """A fit reached the maximum number of passes without converging."""


def row_slices(
    n_rows: int, cells_per_row: int, max_cells: int = MATRIX_CELLS
) -> Iterator[slice]:
    """Return consecutive row slices sized to fit ``max_cells`` elements, given ``cells_per_row`` elements per row."""
    step = max(1, max_cells // cells_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, accurate to about 1e-15 of the squared norms."""
    distances = x @ (-2 * y.T)
    distances += np.einsum("ij,ij->i", x, x)[:, None]
    distances += np.einsum("ij,ij->i", y, y)
    return np.maximum(distances, 0, out=distances)


def newton_minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float, max_passes: int
) -> np.ndarray:
    """Solve a batch of smooth convex problems with Newton's method, one per row of ``initial_params``.

    Every call to ``objective`` is a pass over the data, which is why Newton's method suits Spark: it needs about
    ten passes where a gradient method needs hundreds. A step that increases the loss is backtracked in the next pass.
    A problem has converged when the predicted decrease from a full step is within ``tolerance``, relative to its loss.
    If ``max_passes`` is reached first, the best point so far is returned with a ``ConvergenceWarning``.
    """
    best_params = initial_params.astype(float)
    best_loss = np.full(len(initial_params), np.inf)
    step = np.zeros_like(best_params)
    converged = np.zeros(len(initial_params), bool)
    for _ in range(max_passes):
        loss, gradient, hessian = objective(best_params + step)
        for i in np.flatnonzero(~converged):
            if loss[i] <= best_loss[i] * (1 + 1e-13):
                best_params[i], best_loss[i] = best_params[i] + step[i], loss[i]
                damping = 1e-12 * np.diag(1 + np.diag(hessian[i]))
                step[i] = -np.linalg.solve(hessian[i] + damping, gradient[i])
                converged[i] = -gradient[i] @ step[i] <= tolerance * (1 + loss[i])
            else:
                step[i] /= 3
        if converged.all():
            break
    else:
        message = f"{np.count_nonzero(~converged)} of {len(converged)} fits did not converge in {max_passes} passes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return np.where(converged[:, None], best_params + step, best_params)

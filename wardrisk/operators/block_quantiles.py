"""Exact quantiles of many columns at once, in a few passes over cached blocks and without shuffling rows."""

from collections.abc import Callable

import numpy as np

from wardrisk.operators.blocks import Block, Blocks, Summary

# Each pass divides a quantile's search range into this many intervals.
NUM_PROBES = 16


def column_quantiles(
    blocks: Blocks, get_values: Callable[[Block], np.ndarray], n_quantiles: int
) -> np.ndarray:
    """Return a (columns, quantiles) array of the values at ranks ``i * n // n_quantiles`` among all n selected rows.

    ``get_values`` selects the values from each block. A global quantile lies between the minimum and maximum of the
    per-block quantiles. Each subsequent pass counts the values at or below several probes in that range and narrows
    the bounds to the nearest observed values, until they converge.
    """

    def target_ranks(n_rows: int) -> np.ndarray:
        return np.arange(n_quantiles) * n_rows // n_quantiles

    def compute_local_quantiles(block: Block) -> Summary:
        x = np.sort(get_values(block).T)
        if not x.size:
            sentinel = np.full((len(x), n_quantiles), np.inf)
            return {"count": 0, "lowest": sentinel, "highest": -sentinel}
        return {
            "count": x.shape[1],
            "lowest": x[:, target_ranks(x.shape[1])],
            "highest": x[:, target_ranks(x.shape[1])],
        }

    n_rows, low, high = blocks.total(compute_local_quantiles, _merge_summaries).values()
    while (unconverged := low < high).any():
        columns, quantiles = np.nonzero(unconverged)
        start = low[unconverged, None]
        end = high[unconverged, None]
        steps = np.arange(NUM_PROBES) / NUM_PROBES
        probes = np.clip(
            start * (1 - steps) + end * steps, start, np.nextafter(end, -np.inf)
        )

        def evaluate_probes(block: Block) -> Summary:
            padded = np.pad(
                np.sort(get_values(block).T),
                [(0, 0), (1, 1)],
                constant_values=(-np.inf, np.inf),
            )
            positions = np.vstack(
                [
                    np.searchsorted(x, probes[columns == col], "right")
                    for col, x in enumerate(padded)
                ]
            )
            above = padded[columns[:, None], positions]
            at_or_below = padded[columns[:, None], positions - 1]
            return {"count": positions - 1, "lowest": above, "highest": at_or_below}

        counts, above, at_or_below = blocks.total(
            evaluate_probes, _merge_summaries, n_bytes=3 * probes.nbytes
        ).values()
        is_upper_bound = counts > target_ranks(n_rows)[quantiles, None]
        low[unconverged] = np.where(is_upper_bound, start, above).max(axis=1)
        high[unconverged] = np.where(is_upper_bound, at_or_below, end).min(axis=1)
    return low


def _merge_summaries(first: Summary, second: Summary) -> Summary:
    reducers = {"count": np.add, "lowest": np.minimum, "highest": np.maximum}
    return {
        name: reducer(first[name], second[name]) for name, reducer in reducers.items()
    }

"""Vectorized NumPy operations on ragged arrays, stored as one flat array of values with list offsets in ``bounds``."""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Sums of uint64 hashes wrap on overflow."""
    totals = np.zeros(
        len(bounds) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than hash-based ``np.unique`` on 64-bit keys."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def portions(bounds: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of lists with at most ``max_elements`` elements in total. An oversized list gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate columnar batches until each has at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[0])
        if n_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``ngram_size`` hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngrams = (ngrams ^ (ngrams >> 29)) * GOLDEN_GAMMA + hashes[
            offset : offset + n_ngrams
        ]
    return ngrams

"""Threshold queries on an inverted index using block-max WAND (Ding and Suel, 2011).

Each query term has a cursor into its posting list. The pivot is the first entry whose score upper bound, summed over
the cursors at or before it, reaches the threshold. If the sum of those cursors' block maxima is below the threshold,
they all skip to the earliest block end. Cost depends on the posting lists of the query's terms, not on the index size.

Each step is vectorized over arrays of cursors, so thousands of queries are processed at once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from wardrisk.llm import ragged

BLOCK_POSTINGS = 16

# Sentinel greater than any entry ID.
_END_OF_POSTINGS = (1 << 32) - 1


class InvertedIndex:
    """An index of (term, entry, weight) postings.

    A query is a set of terms, and an entry's score is the sum of those terms' weights in it. Weights are integers, so
    scores do not depend on summation order.
    """

    def __init__(
        self, term_hashes: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> None:
        vocabulary, terms = np.unique(term_hashes, return_inverse=True)
        order = np.argsort(terms << 32 | entries)
        self._vocabulary = pd.Index(vocabulary)
        self._keys = (terms << 32 | entries)[order]
        self._entries = entries[order]
        self._weights = weights[order]
        self._bounds = ragged.lengths_to_bounds(np.bincount(terms))
        self._term_max = np.maximum.reduceat(self._weights, self._bounds[:-1])

        is_block_start = (
            ragged.concat_ranges(0, np.diff(self._bounds)) % BLOCK_POSTINGS == 0
        )
        self._block = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._weights, np.flatnonzero(is_block_start)
        )
        self._block_last = self._entries[np.roll(is_block_start, -1)]

    def look_up(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not in the index."""
        return self._vocabulary.get_indexer(term_hashes)

    def retrieve(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, entry, score) with ``score >= threshold``. Terms must be unique within a query."""
        cursors = self._bounds[terms]
        while len(cursors):
            order = np.argsort(queries << 32 | self._entries[cursors], kind="stable")
            queries, terms, cursors = queries[order], terms[order], cursors[order]
            pivots = self._pivots(queries, terms, cursors, threshold)
            queries, terms, cursors, pivots = (
                arr[pivots >= 0] for arr in (queries, terms, cursors, pivots)
            )
            if not len(cursors):
                return

            is_query_start = ragged.run_start_mask(queries)
            query_starts, query_idx, entries = (
                np.flatnonzero(is_query_start),
                np.cumsum(is_query_start) - 1,
                self._entries[cursors],
            )
            at_or_before_pivot = entries <= pivots
            pivot_cursors = self._seek(terms, cursors, pivots)
            contributes = at_or_before_pivot & (pivot_cursors < self._bounds[terms + 1])
            blocks = self._block.take(pivot_cursors, mode="clip")
            is_candidate = (
                np.add.reduceat(contributes * self._block_max[blocks], query_starts)
                >= threshold
            )

            is_match = (
                contributes
                & is_candidate[query_idx]
                & (self._entries.take(pivot_cursors, mode="clip") == pivots)
            )
            scores = np.zeros(len(query_starts), np.int64)
            np.add.at(
                scores, query_idx[is_match], self._weights[pivot_cursors[is_match]]
            )
            yield tuple(
                arr[scores >= threshold]
                for arr in (queries[query_starts], pivots[query_starts], scores)
            )

            # An upper bound below the threshold stays valid until a block ends or a later cursor's entry is reached.
            skip_limits = np.where(
                contributes,
                self._block_last[blocks] + 1,
                np.where(at_or_before_pivot, _END_OF_POSTINGS, entries),
            )
            targets = np.where(
                is_candidate,
                pivots[query_starts] + 1,
                np.minimum.reduceat(skip_limits, query_starts),
            )
            cursors = self._seek(terms, cursors, targets[query_idx])
            queries, terms, cursors = (
                arr[cursors < self._bounds[terms + 1]]
                for arr in (queries, terms, cursors)
            )

    def _pivots(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the pivot of each cursor's query, or -1 if it has none. A query's cursors must be sorted by entry."""
        is_query_start = ragged.run_start_mask(queries)
        max_weights = self._term_max[terms]
        query_idx = np.cumsum(is_query_start) - 1
        prefix_sums = np.cumsum(max_weights) - max_weights
        prefix_sums -= prefix_sums[is_query_start][query_idx]
        is_pivot = (prefix_sums < threshold) & (prefix_sums + max_weights >= threshold)
        pivots = np.full(query_idx[-1] + 1, -1)
        pivots[query_idx[is_pivot]] = self._entries[cursors[is_pivot]]
        return pivots[query_idx]

    def _seek(
        self, terms: np.ndarray, cursors: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each cursor advanced to the first posting at or after its target entry, or to the end of its list."""
        advanced = cursors.copy()
        to_advance = np.flatnonzero(self._entries[cursors] < targets)
        advanced[to_advance] = np.searchsorted(
            self._keys, terms[to_advance] << 32 | targets[to_advance]
        )
        return advanced

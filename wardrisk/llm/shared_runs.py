"""Verify retrieved passages by counting the question or answer words covered by n-grams shared with the passage."""

import numpy as np
import pandas as pd

from wardrisk.llm import ragged

# Maximum total number of field words in one batch of (item, passage) pairs.
WORDS_PER_BATCH = 1 << 19


def count_matched_words(
    fields: tuple[np.ndarray, np.ndarray],
    item_indices: np.ndarray,
    word_hashes: np.ndarray,
    passage_spans: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """For each (item, passage) pair, count the words of the item's field that are covered by a shared n-gram.

    ``fields`` holds the word hashes of all items' fields and their bounds. Each row of ``passage_spans`` is a start and
    end offset into ``word_hashes``. A field with fewer than ``ngram_size`` words is matched as a single n-gram.
    """
    field_hashes, bounds = fields
    lengths = bounds[item_indices + 1] - bounds[item_indices]
    match_counts = np.zeros(len(item_indices), np.int64)
    for size in range(1, ngram_size + 1):
        pair_indices = np.flatnonzero(np.minimum(lengths, ngram_size) == size)
        for start, stop in ragged.portions(
            ragged.lengths_to_bounds(lengths[pair_indices]), WORDS_PER_BATCH
        ):
            batch = pair_indices[start:stop]
            query_hashes = field_hashes[
                ragged.concat_ranges(bounds[item_indices[batch]], lengths[batch])
            ]
            match_counts[batch] = _count_covered_words(
                query_hashes, lengths[batch], word_hashes, passage_spans[batch], size
            )
    return match_counts


def _count_covered_words(
    query_hashes: np.ndarray,
    lengths: np.ndarray,
    word_hashes: np.ndarray,
    passage_spans: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    bounds = ragged.lengths_to_bounds(lengths)
    n_ngrams = lengths - ngram_size + 1
    ngram_starts, (starts, ends) = (
        ragged.concat_ranges(bounds[:-1], n_ngrams),
        passage_spans.repeat(n_ngrams, axis=0).T,
    )
    ngram_ids, unique_ngrams = pd.factorize(
        ragged.ngram_hashes(query_hashes.view(np.uint64), ngram_size)[ngram_starts]
    )
    text_ngram_ids = pd.Index(unique_ngrams).get_indexer(
        ragged.ngram_hashes(word_hashes.view(np.uint64), ngram_size)
    )
    match_positions = np.flatnonzero(text_ngram_ids >= 0)
    occurrences = np.sort(text_ngram_ids[match_positions] << 32 | match_positions)
    left, right = np.searchsorted(
        occurrences, (ngram_ids << 32) + [starts, ends - ngram_size + 1]
    )
    is_covered = np.zeros(len(query_hashes), bool)
    is_covered[ngram_starts[left < right, None] + np.arange(ngram_size)] = True
    return ragged.sums(is_covered, bounds)

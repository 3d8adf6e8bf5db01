"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from typing import NamedTuple

import numpy as np

from wardrisk.llm import ragged
from wardrisk.llm.texts import TextBatch

BIN_BITS = 8
NUM_BINS = 1 << BIN_BITS
# Each bin stores a hash in this many low bits, and the index of the round that filled it in the high bits.
VALUE_BITS = 54
EMPTY_BIN = np.uint64(2**64 - 1)


class RaggedSets(NamedTuple):
    """Sets stored as a ragged array. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]`` and has no duplicates."""

    elements: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: TextBatch, shingle_words: int) -> RaggedSets:
    """Return the distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """
    words = texts.words()
    word_counts = np.diff(words.bounds)
    padding = shingle_words - 1
    padded_hashes = np.insert(
        texts.ascii_lower().hashes(words), np.repeat(words.bounds[1:], padding), 0
    )
    shingles = ragged.ngram_hashes(padded_hashes, shingle_words)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    sets = [
        ragged.distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return RaggedSets(
        np.concatenate(sets),
        ragged.lengths_to_bounds([len(shingle_set) for shingle_set in sets]),
    )


def compute_signatures(sets: RaggedSets, seed: int) -> np.ndarray:
    """Compute a signature of ``NUM_BINS`` values per set. A bin's match probability is the sets' Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round that
    hits it. After ``NUM_BINS`` rounds, each further round assigns all elements to one bin, so even a single-element set
    fills every bin. Completed sets skip later rounds; a set much larger than ``NUM_BINS`` needs only one.
    """
    sizes = np.diff(sets.bounds)
    signatures = np.full((len(sizes), NUM_BINS), EMPTY_BIN)
    salts = ragged.mix64(
        ragged.mix64(np.array([seed])) + np.arange(2 * NUM_BINS, dtype=np.uint64)
    )
    pending = np.flatnonzero(sizes)
    elements = sets.elements
    row_offsets = ragged.owners(sets.bounds) * NUM_BINS
    for round_idx, salt in enumerate(salts):
        if not len(pending):
            break
        hashes = ragged.mix64(elements ^ salt)
        bins = (
            (hashes >> 64 - BIN_BITS).view(np.int64)
            if round_idx < NUM_BINS
            else round_idx - NUM_BINS
        )
        np.minimum.at(
            signatures.ravel(),
            row_offsets + bins,
            hashes & (1 << VALUE_BITS) - 1 | round_idx << VALUE_BITS,
        )
        has_empty_bin = (signatures[pending] == EMPTY_BIN).any(axis=1)
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[pending])
            pending = pending[has_empty_bin]
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
    return signatures


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of ``band_rows`` consecutive signature values."""
    n_bands = NUM_BINS // band_rows
    bin_hashes = ragged.mix64(signatures ^ ragged.mix64(np.arange(NUM_BINS)))[
        :, : n_bands * band_rows
    ]
    return (
        bin_hashes.reshape(len(signatures), n_bands, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def max_band_rows(similarity: float, false_negative_rate: float) -> int:
    """Return the largest band size that misses pairs of this similarity at no more than ``false_negative_rate``."""
    valid_sizes = [
        rows
        for rows in range(1, NUM_BINS + 1)
        if (1 - similarity**rows) ** (NUM_BINS // rows) <= false_negative_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"{NUM_BINS} coordinates cannot find a similarity of {similarity} that reliably"
        )
    return max(valid_sizes)


def min_signature_matches(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of matching bins to require for a pair of this similarity.

    By the Chernoff bound, such a pair has fewer matches with probability at most ``false_negative_rate``.
    """
    if similarity == 1:
        return NUM_BINS

    def tail_bound(n_matches: int) -> float:
        rates = (
            (n_matches / NUM_BINS, similarity),
            (1 - n_matches / NUM_BINS, 1 - similarity),
        )
        return math.exp(
            -NUM_BINS
            * sum(
                observed * math.log(observed / expected)
                for observed, expected in rates
                if observed
            )
        )

    return sum(
        tail_bound(n_matches) <= false_negative_rate
        for n_matches in range(math.ceil(similarity * NUM_BINS))
    )

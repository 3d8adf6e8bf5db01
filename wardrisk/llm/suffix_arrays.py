"""Suffix arrays and maximal repeats for batches of short sequences, by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from wardrisk.llm import ragged


def build_suffix_array(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array (each suffix's longest common prefix with its predecessor).

    Each sequence is mapped to its own arbitrarily ordered alphabet, so different sequences never share a prefix. Each
    iteration sorts only the suffixes that are still tied; in natural language, few remain after two words.
    """
    size = len(symbols)
    sequence_ids = ragged.owners(bounds)
    sequence_ends = bounds[sequence_ids + 1]
    suffix_array = np.arange(size)
    lcp = np.zeros(size, np.int64)
    tied = np.arange(size)
    # ranks[k] is equal for suffixes that share their first 2**k symbols. Its last entry is the empty-suffix sentinel.
    rank, ranks = np.zeros(size + 1, np.int32), []

    def advance(suffixes: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        return np.where(
            suffixes + steps < sequence_ends[suffixes], suffixes + steps, size
        )

    keys = symbols + ragged.mix64(sequence_ids)
    while len(tied):
        width = 1 << len(ranks)
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = ragged.run_start_mask(keys[sort_order])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start) + 1
        ranks.append(rank.copy())
        lcp[tied[~is_group_start]] = width
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) << 32
            | rank[advance(suffix_array[tied], width)]
        )

    # Each LCP is currently rounded down to a power of two. Recover its lower bits from the earlier ranks.
    for level in reversed(range(len(ranks))):
        idx = np.flatnonzero(lcp > 1 << level)
        can_extend = (
            ranks[level][advance(suffix_array[idx], lcp[idx])]
            == ranks[level][advance(suffix_array[idx - 1], lcp[idx])]
        )
        lcp[idx[can_extend]] += 1 << level
    return suffix_array, lcp


def find_maximal_repeats(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of substrings that repeat within their sequence and are not inside a longer repeat.

    Suffixes that begin with the same repeat form an LCP interval of the suffix array. The depth of the deepest interval
    around a suffix is the larger of its two adjacent LCP values, which is the length of the longest repeat starting
    there. Occurrences may overlap. Both the starts and the ends of the result are in ascending order.
    """
    suffix_array, lcp = build_suffix_array(symbols, bounds)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.roll(repeat_lengths, 1) <= repeat_lengths)
    )
    return starts, repeat_lengths[starts]

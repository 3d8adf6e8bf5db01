"""A trie over letter-count vectors, used to find pairs of words at edit distance one.

Letters are partitioned into groups, and level ``i`` branches on a word's count of letters in group ``i``. An edit
removes at most one letter and adds at most one. A search may therefore deviate from the query's path once to a lower
count (the query's surplus) and once to a higher count (its deficit). The surplus must be used first, so each pair of
distinct paths is found in only one direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardrisk.llm import ragged

# Values of ``SearchStates.spent``: the deviations used so far. ``SURPLUS + 1`` means the deficit is used too.
NOTHING, SURPLUS = range(2)

# The count offset of the next allowed deviation, keyed by ``SearchStates.spent``.
EDIT_OFFSETS = {NOTHING: -1, SURPLUS: 1}

# Searches are processed in batches of this size to bound task memory.
BATCH_SIZE = 1 << 15


class SearchStates(NamedTuple):
    """Parallel arrays of search state: query path index, current node, deviations used, and surplus group or -1."""

    path: np.ndarray
    node: np.ndarray
    spent: np.ndarray
    surplus: np.ndarray

    def take(self, selector: np.ndarray | slice) -> SearchStates:
        return SearchStates(*(values[selector] for values in self))


class CountTrie:
    """A trie built from the rows of ``counts``. ``leaves`` maps each row to its leaf."""

    def __init__(self, counts: np.ndarray) -> None:
        self.leaves = np.zeros(len(counts), np.int64)
        self._edges = []
        for level_counts in counts.T:
            edges, self.leaves = np.unique(
                (self.leaves << 32) + level_counts, return_inverse=True
            )
            self._edges.append(edges)

    def search(
        self, paths: np.ndarray, surplus_levels: range
    ) -> Iterator[SearchStates]:
        """Run a depth-first search for each count vector in ``paths`` and yield the states that reach a leaf.

        The surplus can only be used at ``surplus_levels``.
        """
        zeros = np.zeros(len(paths), np.int64)
        stack = [
            (0, SearchStates(np.arange(len(paths)), zeros, zeros + NOTHING, zeros - 1))
        ]
        while stack:
            level, states = stack.pop()
            if len(states.path) > BATCH_SIZE:
                stack += [
                    (level, states.take(slice(BATCH_SIZE, None))),
                    (level, states.take(slice(BATCH_SIZE))),
                ]
            elif level == len(self._edges):
                yield states
            else:
                branch_from = (
                    (NOTHING, SURPLUS) if level in surplus_levels else (SURPLUS,)
                )
                stack.append(
                    (
                        level + 1,
                        self._descend(
                            states, level, paths[states.path, level], branch_from
                        ),
                    )
                )

    def _descend(
        self,
        states: SearchStates,
        level: int,
        counts: np.ndarray,
        branch_from: tuple[int, ...],
    ) -> SearchStates:
        exact = states._replace(node=(states.node << 32) + counts)
        transitions = [exact]
        for spent in branch_from:
            path, edge, _, surplus = exact.take(states.spent == spent)
            surplus = np.where(surplus < 0, level, surplus)
            transitions.append(
                SearchStates(
                    path,
                    edge + EDIT_OFFSETS[spent],
                    np.full_like(path, spent + 1),
                    surplus,
                )
            )
        candidates = SearchStates(*map(np.concatenate, zip(*transitions)))
        edges = self._edges[level]
        children = np.searchsorted(edges, candidates.node).clip(max=len(edges) - 1)
        return candidates._replace(node=children).take(
            edges[children] == candidates.node
        )


class EncodedWords:
    """Words stored as a flat array of code points. ``letter_groups`` maps each code point to its group."""

    def __init__(
        self, words: list[str], letter_groups: np.ndarray, n_groups: int
    ) -> None:
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.bounds = ragged.lengths_to_bounds(self.lengths)
        self.owners, self.places = ragged.owners(self.bounds), ragged.concat_ranges(
            0, self.lengths
        )
        self.groups = letter_groups[self.letters]
        flat_counts = np.bincount(
            self.owners * n_groups + self.groups, minlength=len(words) * n_groups
        )
        self.counts = flat_counts.reshape(-1, n_groups)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each word and, for each letter, the hash of its word with that letter deleted."""

        def prefix_sums(positions: np.ndarray) -> np.ndarray:
            return np.append(
                np.uint64(0), np.cumsum(ragged.mix64(positions << 21 | self.letters))
            )

        unshifted = prefix_sums(self.places)
        shifted = prefix_sums(self.places - 1)
        prefix_hashes = unshifted[:-1] - unshifted[self.bounds[self.owners]]
        return np.diff(unshifted[self.bounds]), prefix_hashes + (
            shifted[self.bounds[self.owners + 1]] - shifted[1:]
        )

    def differ_only_at(
        self, letter_ids: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        """Check whether deleting or substituting each given letter turns its word into the paired target word."""
        word_ids = self.owners[letter_ids]
        edit_positions = self.places[letter_ids]
        length_diff = self.lengths[word_ids] - self.lengths[target_ids]
        bounds = ragged.lengths_to_bounds(self.lengths[word_ids] - 1)
        pair_ids = ragged.owners(bounds)
        positions = ragged.concat_ranges(0, self.lengths[word_ids] - 1)
        after_edit = positions >= edit_positions[pair_ids]
        source = self.letters[self.bounds[word_ids][pair_ids] + positions + after_edit]
        target = self.letters[
            self.bounds[target_ids][pair_ids]
            + positions
            + (after_edit & (length_diff == 0)[pair_ids])
        ]
        return ragged.sums(source != target, bounds) == 0


def find_near_pairs(
    words: EncodedWords,
    indexed_ids: np.ndarray,
    surplus_levels: range,
    within_leaves: bool = True,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search a trie of ``indexed_ids`` for every word and yield batches of (query, match) ids at edit distance one.

    A leaf can contain many anagrams, so queries are not compared with every word in it. The search identifies the group
    from which the query must drop a letter, and only leaf words matching the hash of the remaining letters are checked.
    """
    trie = CountTrie(words.counts[indexed_ids])
    word_ids = words.owners
    positions = words.places
    word_hashes, deletion_hashes = words.hashes()
    wildcard_hashes = ragged.mix64(deletion_hashes + positions.astype(np.uint64))
    word_to_leaf = np.full(len(word_hashes), -1)
    word_to_leaf[indexed_ids] = trie.leaves
    indexed_letters = np.flatnonzero(word_to_leaf[word_ids] >= 0)
    entries = np.concatenate([indexed_ids, word_ids[indexed_letters]])
    leaf_index = _MultiValueIndex(
        _leaf_keys(
            word_to_leaf[entries],
            np.concatenate(
                [word_hashes[indexed_ids], wildcard_hashes[indexed_letters]]
            ),
        ),
        entries,
    )

    # Words with equal count vectors share one search. Its letters are sorted by group, so group -1 can select them all.
    _, representatives, word_to_path = np.unique(
        CountTrie(words.counts).leaves, return_index=True, return_inverse=True
    )
    n_groups = words.counts.shape[1]
    buckets = word_to_path[word_ids] * n_groups + words.groups
    bucket_order = np.argsort(buckets)
    bucket_bounds = ragged.lengths_to_bounds(
        np.bincount(buckets, minlength=len(representatives) * n_groups)
    )
    is_run_start = ragged.run_start_mask(words.letters) | (positions == 0)

    for leaf_states in trie.search(words.counts[representatives], surplus_levels):
        path, leaf, spent, surplus = leaf_states.take(
            (leaf_states.spent != NOTHING) | within_leaves
        )
        starts = bucket_bounds[path * n_groups + surplus.clip(min=0)]
        sizes = (
            bucket_bounds[
                path * n_groups + np.where(surplus < 0, n_groups, surplus + 1)
            ]
            - starts
        )
        for first, last in ragged.portions(ragged.lengths_to_bounds(sizes), BATCH_SIZE):
            letter_ids = bucket_order[
                ragged.concat_ranges(starts[first:last], sizes[first:last])
            ]
            state_ids = np.repeat(np.arange(first, last), sizes[first:last])
            probe_hashes = np.where(
                spent[state_ids] == SURPLUS,
                deletion_hashes[letter_ids],
                wildcard_hashes[letter_ids],
            )
            hits, match_ids = leaf_index.find(_leaf_keys(leaf[state_ids], probe_hashes))
            letter_ids = letter_ids[hits]
            state_ids = state_ids[hits]
            # Deduplicate: words in the same leaf match in both directions, and deleting any letter of a run
            # gives the same word.
            keep_mask = np.choose(
                spent[state_ids],
                [word_ids[letter_ids] < match_ids, is_run_start[letter_ids], True],
            )
            keep_mask &= word_to_leaf[match_ids] == leaf[state_ids]
            letter_ids = letter_ids[keep_mask]
            match_ids = match_ids[keep_mask]
            verified = words.differ_only_at(letter_ids, match_ids)
            yield word_ids[letter_ids[verified]], match_ids[verified]


def _leaf_keys(leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack leaf ids and hashes into keys that sort by leaf, so the lookups of one search stay in the CPU cache."""
    return leaves.astype(np.uint64) << 46 | hashes >> 18


class _MultiValueIndex:
    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        run_starts = np.flatnonzero(ragged.run_start_mask(keys[order]))
        self._keys = keys[order[run_starts]]
        self._bounds = np.append(run_starts, len(keys))
        self._values = values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (position in ``keys``, value) arrays covering every value stored under the given keys."""
        slots = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        hits = np.flatnonzero(self._keys[slots] == keys)
        starts = self._bounds[slots[hits]]
        sizes = self._bounds[slots[hits] + 1] - starts
        return np.repeat(hits, sizes), self._values[ragged.concat_ranges(starts, sizes)]

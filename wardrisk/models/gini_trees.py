"""Level-wise training of a single random forest tree from class histograms.

A histogram counts rows by open node, candidate feature, bin and class. It is stored sparsely, as the sorted codes of
the combinations that occur, because deep levels have thousands of nodes with only a few rows each. Histograms of
different rows merge exactly, so the same builder works for distributed rows and for rows held by a single task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardrisk.models.numerics import row_slices
from wardrisk.models.trees import MAX_BINS, Tree
from wardrisk.operators.parcels import hash_keys

# Bit layout of a code, from the least significant bit: class, bin, then the combined node and candidate index.
_BIN_SHIFT, _CANDIDATE_SHIFT = 1, 9

# Approximate rows per chunk when building histograms, which keeps the working arrays small enough for the CPU cache.
TALLIED_ROWS = 8_192

# At this many rows per node or more, counting into a dense array is faster than sorting the codes.
DENSE_ROWS = 128

# The best split of an open node. ``sums`` and ``left`` are (rows, positives); ``candidate`` is -1 if there is no split.
NODE_SPLIT_DTYPE = np.dtype(
    [
        ("sums", "f8", 2),
        ("candidate", "i4"),
        ("threshold", "u1"),
        ("left", "f8", 2),
        ("decrease", "f8"),
    ]
)


class ClassHistogram(NamedTuple):
    codes: np.ndarray
    counts: np.ndarray


class PendingSubtree(NamedTuple):
    """A node whose subtree is deferred to be built separately."""

    depth: int
    path: np.uint64
    n_rows: int


def codes_per_node(n_candidates: int) -> int:
    """Return the number of histogram codes per node.

    Dividing a code by this gives its node index; the remainder is its code in a histogram of that node alone.
    """
    return n_candidates << _CANDIDATE_SHIFT


def count_classes(
    bins: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
    node_indices: np.ndarray,
    candidates: np.ndarray,
) -> ClassHistogram:
    """Build the class histogram of rows in the open nodes at ``node_indices``, weighted by ``copies`` (one byte)."""
    n_candidates = candidates.shape[1]
    n_codes = len(candidates) * codes_per_node(n_candidates)
    code_dtype = np.int32 if n_codes < 1 << 23 else np.int64

    def encode_rows(chunk: slice) -> np.ndarray:
        """Return the codes for a chunk of rows, with shape (candidates, rows)."""
        flat_indices = candidates.T.take(node_indices[chunk], axis=1)
        flat_indices += np.arange(0, bins[chunk].size, bins.shape[1])
        codes = np.left_shift(
            bins[chunk].take(flat_indices), _BIN_SHIFT, dtype=code_dtype
        )
        codes += (
            node_indices[chunk] * codes_per_node(n_candidates) + labels[chunk]
        ).astype(code_dtype)
        codes += np.arange(n_candidates, dtype=code_dtype)[:, None] << _CANDIDATE_SHIFT
        return codes

    if len(node_indices) >= DENSE_ROWS * len(candidates):
        counts = np.zeros(n_codes)
        for chunk in row_slices(
            len(node_indices), 1, max(TALLIED_ROWS, n_codes // n_candidates)
        ):
            counts += np.bincount(
                encode_rows(chunk).ravel(),
                np.tile(copies[chunk].astype(float), n_candidates),
                n_codes,
            )
        codes = np.flatnonzero(counts > 0)
        return ClassHistogram(codes, counts.take(codes).astype(np.int64))
    # Pack the weight into the low byte so that a plain sort orders codes and weights together.
    packed = np.sort(encode_rows(slice(None)) << 8 | copies, axis=None)
    starts = _run_starts(packed >> 8)
    cum_counts = np.cumsum(packed & 0xFF).take(np.append(starts[1:], len(packed)) - 1)
    return ClassHistogram(
        (packed.take(starts) >> 8).astype(np.int64), np.diff(cum_counts, prepend=0)
    )


class GiniTreeBuilder:
    """Builds a tree incrementally from the best splits of its ``open`` nodes on their ``candidates``.

    Call ``absorb`` until no nodes are open. Nodes are split until they are pure, reach ``max_depth`` or contain only
    identical rows. A node whose candidates are all constant is retried with further features. A child with at most
    ``set_aside_rows`` rows is deferred to ``set_aside`` instead of being opened. A node's candidates are determined by
    its path, a hash of the root's path and the left/right decisions that lead to the node.
    """

    def __init__(
        self,
        path: np.uint64,
        n_features: int,
        n_candidates: int,
        max_depth: int,
        set_aside_rows: int = 0,
    ) -> None:
        self.tree = Tree.leaf()
        self.open = np.zeros(1, np.intp)
        self.set_aside: dict[int, PendingSubtree] = {}
        self.decrease = np.zeros(n_features)
        self._paths = np.array([path], np.uint64)
        self._n_candidates = n_candidates
        self._max_depth = max_depth
        self._set_aside_rows = set_aside_rows
        self._feature_orders = self._shuffled_features(self._paths)
        self._n_tried = np.zeros(1, np.intp)
        self._depths = np.zeros(1, np.intp)
        self._sizes = np.zeros(1, int)

    @property
    def candidates(self) -> np.ndarray:
        """The current candidate features of each open node, with shape (open nodes, candidates)."""
        return self._feature_orders[:, : self._n_candidates].astype(np.intp)

    def absorb(self, best_splits: np.ndarray) -> None:
        totals = best_splits["sums"]
        split_indices = np.flatnonzero(best_splits["candidate"] >= 0)
        self.tree.value[self.open] = totals[:, 1] / totals[:, 0]

        splits = best_splits[split_indices]
        features = self._feature_orders[split_indices, splits["candidate"]]
        children = self.tree.split(
            self.open[split_indices], features, splits["threshold"]
        ).ravel()
        n_rows, n_positives = (
            np.hstack([splits["left"], splits["sums"] - splits["left"]])
            .reshape(-1, 2)
            .T
        )
        self.tree.value[children] = n_positives / n_rows
        self.decrease += np.bincount(features, splits["decrease"], len(self.decrease))

        depths = self._depths[split_indices].repeat(2) + 1
        is_splittable = (
            (n_positives > 0) & (n_positives < n_rows) & (depths < self._max_depth)
        )
        is_small = n_rows <= self._set_aside_rows
        paths = hash_keys(
            np.column_stack(
                [self._paths[split_indices], ~self._paths[split_indices]]
            ).ravel()
        )
        is_deferred = is_splittable & is_small
        is_open = is_splittable & ~is_small
        subtrees = map(
            PendingSubtree,
            depths[is_deferred],
            paths[is_deferred],
            n_rows[is_deferred].astype(int),
        )
        self.set_aside.update(zip(children[is_deferred].tolist(), subtrees))

        n_tried = self._n_tried + self._n_candidates
        needs_retry = _is_impure(totals) & (n_tried < len(self.decrease))
        needs_retry[split_indices] = False
        retry_orders = np.roll(
            self._feature_orders[needs_retry], -self._n_candidates, axis=1
        )
        self.open = np.concatenate([self.open[needs_retry], children[is_open]])
        self._feature_orders = np.concatenate(
            [retry_orders, self._shuffled_features(paths[is_open])]
        )
        self._paths = np.concatenate([self._paths[needs_retry], paths[is_open]])
        self._n_tried = np.concatenate(
            [n_tried[needs_retry], np.zeros(is_open.sum(), np.intp)]
        )
        self._depths = np.concatenate([self._depths[needs_retry], depths[is_open]])
        self._sizes = np.concatenate([totals[needs_retry, 0], n_rows[is_open]]).astype(
            int
        )

    def unfinished(self) -> list[tuple[int, int]]:
        """Return (node, row count) for each open or deferred node below the root."""
        return [
            *zip(self.open, self._sizes),
            *((node, subtree.n_rows) for node, subtree in self.set_aside.items()),
        ]

    def branch_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the depths and paths of the pending subtrees, as arrays indexed by node."""
        depths = np.zeros(len(self.tree), np.int16)
        paths = np.zeros(len(self.tree), np.uint64)
        for node, subtree in self.set_aside.items():
            depths[node], paths[node] = subtree.depth, subtree.path
        return depths, paths

    def finish(
        self, rows: np.ndarray, row_indices: np.ndarray, copies: np.ndarray
    ) -> None:
        """Build the rest of the tree from the rows at ``row_indices``, weighted by ``copies``.

        Each row holds its bins followed by its label.
        """
        offsets = np.array([0, len(row_indices)])
        while len(self.open):
            best_splits, goes_right = map(
                np.concatenate,
                zip(*self._splits_in_turn(rows, row_indices, copies, offsets)),
            )
            parents = self.open
            self.absorb(best_splits)
            left = self.tree.left.take(parents)
            child_indices = self.tree.places_among(
                self.open,
                np.column_stack([left, left + (best_splits["candidate"] >= 0)]),
            )
            offsets, row_indices, copies = _partition_rows(
                offsets, goes_right, child_indices, row_indices, copies
            )

    def _splits_in_turn(
        self,
        rows: np.ndarray,
        row_indices: np.ndarray,
        copies: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the best splits and a mask of the rows that go right, for one batch of nodes at a time.

        ``offsets`` marks where each node's rows start in ``row_indices``.
        """
        candidates, start = self.candidates, 0
        while start < len(candidates):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + TALLIED_ROWS, "right") - 1,
            )
            chunk = slice(offsets[start], offsets[stop])
            features = candidates[start:stop]
            if len(features) == 1:
                yield self._split_one(
                    rows, row_indices[chunk], copies[chunk], features[0]
                )
            else:
                node_indices = np.arange(len(features)).repeat(
                    np.diff(offsets[start : stop + 1])
                )
                yield self._split_several(
                    rows.take(row_indices[chunk], axis=0),
                    copies[chunk],
                    node_indices,
                    features,
                )
            start = stop

    def _split_one(
        self,
        rows: np.ndarray,
        row_indices: np.ndarray,
        copies: np.ndarray,
        features: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find one node's best split. It may hold every row, so only the labels and candidate bins are copied."""
        bins = np.empty((len(row_indices), len(features) + 1), np.uint8)
        for chunk in row_slices(len(row_indices), 1, TALLIED_ROWS):
            bins[chunk] = rows.take(row_indices[chunk], axis=0)[
                :, [*features, len(self.decrease)]
            ]
        node_indices = np.broadcast_to(0, len(bins))
        candidates = np.arange(len(features))[None]
        splits = find_best_splits(
            count_classes(bins, bins[:, -1], copies, node_indices, candidates),
            self._n_candidates,
        )
        return splits, (bins[:, splits["candidate"][0]] > splits["threshold"]) & (
            splits["candidate"] >= 0
        )

    def _split_several(
        self,
        bins: np.ndarray,
        copies: np.ndarray,
        node_indices: np.ndarray,
        features: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        splits = find_best_splits(
            count_classes(
                bins, bins[:, len(self.decrease)], copies, node_indices, features
            ),
            self._n_candidates,
        )
        flat_indices = features[np.arange(len(splits)), splits["candidate"]].take(
            node_indices
        )
        flat_indices += np.arange(0, bins.size, bins.shape[1])
        return splits, bins.take(flat_indices) > np.where(
            splits["candidate"] < 0, MAX_BINS, splits["threshold"]
        ).take(node_indices)

    def _shuffled_features(self, paths: np.ndarray) -> np.ndarray:
        feature_salts = np.arange(1, len(self.decrease) + 1, dtype=np.uint64)
        orders = np.empty(
            (len(paths), len(feature_salts)), np.min_scalar_type(len(feature_salts))
        )
        for chunk in row_slices(len(paths), len(feature_salts), 4 * TALLIED_ROWS):
            orders[chunk] = np.argsort(
                hash_keys(paths[chunk, None] + feature_salts), axis=1
            )
        return orders


def find_best_splits(histogram: ClassHistogram, n_candidates: int) -> np.ndarray:
    """Return the totals and the split with the lowest Gini impurity for each node in a histogram."""
    codes, counts = histogram
    groups = codes >> _CANDIDATE_SHIFT
    cells = codes >> _BIN_SHIFT
    prefix_sums = np.zeros((2, len(codes) + 1))
    prefix_sums[0, 1:], prefix_sums[1, 1:] = np.cumsum(counts), np.cumsum(
        counts * (codes & 1)
    )
    group_prefix_sums = prefix_sums.take(
        np.append(_run_starts(groups), len(codes)), axis=1
    )
    group_totals = np.diff(group_prefix_sums)
    totals = group_totals.T[::n_candidates]

    cuts = 1 + np.flatnonzero((cells[1:] != cells[:-1]) & (groups[1:] == groups[:-1]))
    cut_groups = groups.take(cuts)
    left = (
        prefix_sums.take(cuts, axis=1) - group_prefix_sums.take(cut_groups, axis=1)
    ).T
    scores = _purity(left) + _purity(group_totals.take(cut_groups, axis=1).T - left)
    node_indices = cut_groups // n_candidates

    starts = _run_starts(node_indices)
    tied = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, starts).repeat(
            np.diff(starts, append=len(scores))
        )
    )
    best = tied[_run_starts(node_indices[tied])]
    best = best[_is_impure(totals)[node_indices[best]]]

    splits = np.zeros(len(totals), NODE_SPLIT_DTYPE)
    split_indices = node_indices[best]
    splits["sums"], splits["candidate"] = totals, -1
    splits["candidate"][split_indices], splits["left"][split_indices] = (
        cut_groups[best] % n_candidates,
        left[best],
    )
    splits["threshold"][split_indices] = (
        (cells[cuts[best] - 1] & 0xFF) + (cells[cuts[best]] & 0xFF)
    ) // 2
    splits["decrease"][split_indices] = 2 * np.maximum(
        scores[best] - _purity(totals[split_indices]), 0
    )
    return splits


def _partition_rows(
    offsets: np.ndarray,
    goes_right: np.ndarray,
    child_indices: np.ndarray,
    *columns: np.ndarray,
) -> list[np.ndarray]:
    """Return the next level's node offsets, followed by the columns reordered to match.

    ``child_indices`` has shape (nodes, 2) and holds each child's index among the next level's nodes, or -1 if its rows
    are dropped. Per-row node indices use the smallest dtype that fits.
    """
    left, right = (
        (child_indices.T + 1)
        .astype(np.min_scalar_type(child_indices.max() + 1))
        .repeat(np.diff(offsets), axis=1)
    )
    targets = left ^ ((left ^ right) * goes_right)
    ends = np.cumsum(np.bincount(targets))
    order = np.argsort(targets, kind="stable")[ends[0] :]
    return [ends - ends[0], *(column.take(order) for column in columns)]


def _purity(sums: np.ndarray) -> np.ndarray:
    return sums[:, 1] ** 2 / sums[:, 0]


def _is_impure(sums: np.ndarray) -> np.ndarray:
    return (sums[:, 1] > 0) & (sums[:, 1] < sums[:, 0])


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)

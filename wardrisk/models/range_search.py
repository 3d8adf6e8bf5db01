"""Range search within one tile of a neighbour search: find the candidate points within each query's radius.

The points are partitioned into k-d tree boxes (Friedman, Bentley and Finkel, 1977), and each query prunes the boxes
outside its radius. Pruning works best on binary flags and categorical codes, whose values are far apart, and on the
principal axes of the other features (Sproull, 1991). The remaining pairs are screened in single precision, in batches
that fit the CPU cache: first on the columns that vary most within a box, then on all columns. Every step allows for its
rounding error, so no pair within a radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from wardrisk.estimators import Saved
from wardrisk.models.numerics import row_slices

# A box with more than BOX_ROWS points is split in two. The split is chosen from a sample of about SPLIT_SAMPLE_ROWS.
BOX_ROWS = 384
SPLIT_SAMPLE_ROWS = 128

# PCA is fitted on about PCA_SAMPLE_ROWS points, using the features with more than CODE_VALUES distinct sampled values.
PCA_SAMPLE_ROWS = 2_048
CODE_VALUES = 16

# The first screening pass skips axes whose variance is below this fraction of the median axis variance.
MINOR_VARIANCE = 0.45

# Number of pairs screened per batch, and approximate number of matching pairs per output batch.
SCREEN_BATCH_PAIRS = 1 << 17
OUTPUT_BATCH_PAIRS = 1 << 14


@dataclass(frozen=True)
class Regions(Saved):
    """A coarse partitioning of the feature space into boxes, numbered so that the halves of a split are adjacent.

    Each cut is [region, feature, threshold]. The region's rows above the threshold go to a new region right after it.
    """

    cuts: list[list] = field(default_factory=list)

    @classmethod
    def of(cls, sample: np.ndarray, max_rows: int) -> Regions:
        """Split until each region has at most ``max_rows`` sample rows, unless its rows are identical."""
        boxes = [np.arange(len(sample))]
        cuts = []
        region = 0
        while region < len(boxes):
            feature, halves = _split_box(sample, boxes[region], max_rows)
            if halves:
                boxes[region : region + 1] = sorted(
                    halves, key=lambda half: sample[half[0], feature]
                )
                cuts.append(
                    [region, feature, float(sample[boxes[region], feature].max())]
                )
            else:
                region += 1
        return cls(cuts)

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def locate(self, x: np.ndarray) -> np.ndarray:
        regions = np.zeros(len(x), np.intp)
        for split_region, feature, threshold in self.cuts:
            regions += (regions > split_region) | (
                (regions == split_region) & (x[:, feature] > threshold)
            )
        return regions


def find_pairs_within_bounds(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of query and point indices: all pairs within the query's radius, plus a few just outside it."""
    buffer, n_buffered = [], 0
    for pairs in (
        _screen_pairs(queries, points, radii) if len(queries) and len(points) else ()
    ):
        buffer.append(pairs)
        n_buffered += pairs.shape[1]
        if n_buffered >= OUTPUT_BATCH_PAIRS:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def find_overlapping_boxes(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each leaf box, yield the indices of the queries whose radius overlaps it and the indices of its points."""
    queries_by_feature = np.ascontiguousarray(queries.T)
    squared_radii = np.square(radii) * (1 + 1e-9)
    stack = [
        (
            np.arange(len(queries)),
            np.zeros(len(queries)),
            np.arange(len(points)),
            {},
            [],
        )
    ]
    while stack:
        query_idx, squared_dists, point_idx, extents, last_split = stack.pop()
        # Tighten the bounding box on the last split feature and on constant features, which also help prune queries.
        box = points.take(point_idx, axis=0)
        new_extents = {
            col: (box[0, col], box[0, col])
            for col in np.flatnonzero((box == box[0]).all(axis=0)).tolist()
        }
        new_extents |= {
            col: (box[:, col].min(), box[:, col].max()) for col in last_split
        }
        for feature, extent in new_extents.items() - extents.items():
            values = queries_by_feature[feature].take(query_idx)
            if feature in extents:
                squared_dists = squared_dists - np.square(
                    values - values.clip(*extents[feature])
                )
            squared_dists = squared_dists + np.square(values - values.clip(*extent))
        if len(
            in_range := np.flatnonzero(squared_dists <= squared_radii.take(query_idx))
        ):
            query_idx, squared_dists = query_idx.take(in_range), squared_dists.take(
                in_range
            )
            feature, halves = _split_box(points, point_idx, BOX_ROWS)
            stack += [
                (query_idx, squared_dists, half, extents | new_extents, [feature])
                for half in halves
            ]
            if not halves:
                yield query_idx, point_idx


def _split_box(
    points: np.ndarray, point_idx: np.ndarray, max_rows: int
) -> tuple[int, list[np.ndarray]]:
    """Return the feature whose mean best separates the points, and the indices of both halves (empty if not split)."""
    if len(point_idx) <= max_rows:
        return 0, []
    sample = points[point_idx[:: max(1, len(point_idx) // SPLIT_SAMPLE_ROWS)]]
    means = sample.mean(axis=0)
    is_upper = sample > means
    lower_max = np.where(is_upper, sample.min(axis=0), sample).max(axis=0)
    upper_min = np.where(is_upper, sample, sample.max(axis=0)).min(axis=0)
    gaps = np.where(is_upper, sample - lower_max, upper_min - sample)
    weights = np.abs(is_upper - is_upper.mean(axis=0))
    # Squared gaps would score all standardised flags equally. A slightly lower exponent favours balanced splits.
    feature = int((gaps**1.75 * weights).sum(axis=0).argmax())
    above_mean = points[point_idx, feature] > means[feature]
    halves = sorted(
        [point_idx[above_mean], point_idx[~above_mean]], key=len, reverse=True
    )
    return feature, halves if len(halves[1]) else []


class FeatureLayout(NamedTuple):
    """Rotated rows, with columns ordered as major axes, codes, minor axes and flags, and their adjusted radii."""

    queries: np.ndarray
    members: np.ndarray
    bounds: np.ndarray
    major: slice
    flags: slice


def rotate_to_principal_axes(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> FeatureLayout:
    """Rotate all features except flags and codes. Distances change only by rounding, so the radii are padded for it."""
    sample = points[:: max(1, len(points) // PCA_SAMPLE_ROWS)]
    n_distinct = 1 + np.count_nonzero(np.diff(np.sort(sample, axis=0), axis=0), axis=0)
    is_flag = n_distinct <= 2
    is_continuous = n_distinct > CODE_VALUES
    centre = np.median(sample, axis=0)
    centred = (sample - centre)[:, is_continuous]
    centred /= np.abs(centred).max(initial=0) or 1
    variances, axes = np.linalg.eigh(centred.T @ centred)
    n_minor = (
        np.count_nonzero(variances < MINOR_VARIANCE * np.median(variances))
        if len(axes)
        else 0
    )

    identity = np.eye(points.shape[1])
    minor, major = np.hsplit(identity[:, is_continuous] @ axes, [n_minor])
    rotation = np.hstack(
        [major, identity[:, ~is_flag & ~is_continuous], minor, identity[:, is_flag]]
    )

    def rotate(x: np.ndarray) -> np.ndarray:
        rotated = np.empty(x.shape)
        for batch in row_slices(len(x), x.shape[1], SCREEN_BATCH_PAIRS):
            rotated[batch] = (x[batch] - centre) @ rotation
        return rotated

    queries = rotate(queries)
    first_flag = np.count_nonzero(~is_flag)
    padded_radii = radii + 1e-12 * len(rotation) * (
        radii + np.maximum(queries.max(axis=1), -queries.min(axis=1))
    )
    return FeatureLayout(
        queries,
        rotate(points),
        padded_radii,
        slice(first_flag - n_minor),
        slice(first_flag, None),
    )


def _screen_pairs(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of candidate (query, point) pairs, screened with single-precision dot products.

    A product's rounding error is below ``rel_tol`` times the two squared norms, so those are reduced by that much.
    """
    queries, points, radii, major, flags = rotate_to_principal_axes(
        queries, points, radii
    )
    rel_tol = (points.shape[1] + 8) * 2.0**-22
    centre = np.median(points[:SPLIT_SAMPLE_ROWS], axis=0)
    # After scaling, a query in range of any point is within 2 of the centre in every feature, so nothing overflows.
    scale = max(np.ptp(points, axis=0).max(), radii.max()) or 1

    def scale_and_augment(
        x: np.ndarray, columns: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        augmented = np.ones((len(x), len(centre[columns]) + 1), np.float32)
        for batch in row_slices(len(x), x.shape[1], SCREEN_BATCH_PAIRS):
            augmented[batch, :-1] = (
                (x[batch, columns] - centre[columns]) / scale
            ).clip(-4, 4)
        return augmented, np.einsum(
            "ij,ij->i", augmented[:, :-1], augmented[:, :-1], dtype=float
        ) * (1 - rel_tol)

    def build_factors(columns: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point matrix, the query matrix and each query's upper limit on their product."""
        (left, point_sq_norms), (right, query_sq_norms) = scale_and_augment(
            points, columns
        ), scale_and_augment(queries, columns)
        left *= -2
        left[:, -1] = point_sq_norms
        return (
            left,
            right,
            (np.square(radii / scale) * (1 + rel_tol) - query_sq_norms + 1e-30).astype(
                np.float32
            ),
        )

    (major_left, major_right, major_limits), (left, right, limits) = build_factors(
        major
    ), build_factors(slice(None))
    flag_patterns, pattern_idx = _distinct_rows(queries[:, flags])
    for query_idx, point_idx in find_overlapping_boxes(queries, points, radii):
        # Queries with the same flags share the flags' contribution to the box distance, so compute it once per pattern.
        box_flags = points[point_idx, flags]
        gaps = (
            (
                flag_patterns
                - flag_patterns.clip(box_flags.min(axis=0), box_flags.max(axis=0))
            )
            / scale
        ).clip(-4, 4)
        flag_sq_dists = (np.square(gaps).sum(axis=1) * (1 - rel_tol)).astype(np.float32)
        box = major_left.take(point_idx, axis=0)
        min_products = np.empty(len(query_idx), np.float32)
        for batch in row_slices(len(query_idx), max(box.shape), SCREEN_BATCH_PAIRS):
            (box @ major_right.take(query_idx[batch], axis=0).T).min(
                axis=0, out=min_products[batch]
            )
        candidates = query_idx[
            min_products
            <= major_limits.take(query_idx)
            - flag_sq_dists.take(pattern_idx.take(query_idx))
        ]

        box = left.take(point_idx, axis=0)
        for batch in row_slices(len(candidates), max(box.shape), SCREEN_BATCH_PAIRS):
            rows = candidates[batch]
            point, query = np.divmod(
                np.flatnonzero(box @ right.take(rows, axis=0).T <= limits.take(rows)),
                len(rows),
            )
            yield np.array([rows[query], point_idx[point]])


def _distinct_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse index that maps each input row to one of them."""
    if not x.shape[1]:
        return x[:1], np.zeros(len(x), np.intp)
    row_keys = np.ascontiguousarray(x).view(f"V{x.itemsize * x.shape[1]}").ravel()
    _, first_idx, inverse = np.unique(row_keys, return_index=True, return_inverse=True)
    return x[first_idx], inverse

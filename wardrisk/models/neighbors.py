"""Exact k-nearest-neighbour search, and the classifier built on it.

With dozens of features most distances are similar, and no index can prune nearly all pairs. The training rows
(members) are therefore split into partitions (``part``) and the queries into shards (``share``), and the two are
cross-joined. Each task keeps its query shard in memory and streams through its partition one tile at a time. A query's
current k-th distance bounds the ``range_search`` over the next tile.

Large tables are also divided into regions. Each query searches its own region first to get a tight initial bound.
Partitions are then streamed in region order, so the members of a tile are similar and more of them can be pruned
together. Regions affect only performance: every member within a query's bound is still evaluated.

With many partitions, the search runs in rounds that each double the number of members scanned. The current top k are
shuffled with the queries, and a task emits only neighbours that improve on them: about k per query per round,
regardless of the number of partitions. ``near_neighbors`` compares fewer pairs, but is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, row_number, sequence

from wardrisk.functions.sql_text import quoted
from wardrisk.models.base import Classifier, RiskModel, TrainingSet
from wardrisk.models.numerics import row_slices
from wardrisk.models.range_search import Regions, find_pairs_within_bounds
from wardrisk.operators.blocks import Block, Blocks
from wardrisk.operators.parcels import (
    assign_salt_buckets,
    pack_groups,
    count_salt_buckets,
    unpack_payloads,
)
from wardrisk.workspace import materialize, release

# Maximum number of members, and of queries, per tile. Small tables are still partitioned, for some parallelism.
TILE_ROWS = 65_536
TILES_PER_PART = 16
MIN_PARTITIONS = 3

# Queries without a distance bound are compared with the whole tile, so tiles start small and double in size.
FIRST_TILE_ROWS = 1_024

# Regions pay off from REGIONS_FROM_ROWS members. They are fitted by splitting a sample until each holds few sample rows.
REGIONS_FROM_ROWS = 250_000
SAMPLE_ROWS = 2_048
SAMPLE_ROWS_PER_REGION = 64

# Members are split into this many segments, whose minimum distances give an upper bound on a query's k-th distance.
SHORTLIST_SEGMENTS = 64

NEIGHBOR_SCHEMA = "key bigint, neighbor bigint, distance double, neighbor_label int"

_NEIGHBOR_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("neighbor", "<i8"),
        ("distance", "<f8"),
        ("neighbor_label", "<i4"),
    ]
)

# Payload types, stored in the ``holds`` column. A task reads its payloads in this order.
_QUERIES, _BOUNDS, _BEST, _MEMBERS = range(4)


class NeighborPairs(NamedTuple):
    """Query and member indices, with the distance of each pair."""

    query: np.ndarray
    member: np.ndarray
    distance: np.ndarray


@dataclass(eq=False)
class NearestNeighbors(Classifier):
    """Exact ``k``-nearest-neighbours classifier with uniform weights."""

    k: int = 5

    def fit_on(self, data: TrainingSet) -> NeighborsModel:
        n_parts = _num_partitions(data.blocks.n_rows, TILES_PER_PART * TILE_ROWS)
        is_large = data.blocks.n_rows >= REGIONS_FROM_ROWS
        regions = (
            _fit_regions(data.blocks, len(data.features)) if is_large else Regions()
        )

        def pack_block(block: Block) -> Iterator[dict]:
            group_keys = {
                "part": assign_salt_buckets(block["key"], n_parts),
                "region": regions.locate(block["x"]),
            }
            yield pack_groups(group_keys, rows=_block_to_points(block, block["y"]))

        members = materialize(
            data.blocks.to_frame(pack_block, "part int, region int, rows binary")
        )
        return NeighborsModel(
            data.features, data.roles.key, members, n_parts, self.k, regions
        )


@dataclass(eq=False)
class NeighborsModel(RiskModel):
    """A fitted k-NN model. Scoring also adds ``farthest_distance``, the distance to the farthest neighbour used."""

    key: str
    members: DataFrame
    n_parts: int
    k: int
    regions: Regions = field(default_factory=Regions)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return (key, neighbor, distance, neighbor_label, rank). Distance ties are broken by the lower neighbor key."""
        with Blocks.of(queries, self.key, self.features) as blocks:
            n_shares, parts = _num_partitions(blocks.n_rows, TILE_ROWS), range(
                min(MIN_PARTITIONS, self.n_parts)
            )
            initial_payloads = query_payloads = _shard_queries(
                blocks, lambda block: assign_salt_buckets(block["key"], n_shares)
            )
            if len(self.regions) > 1 and blocks.n_rows:
                initial_payloads = query_payloads.union(
                    _neighbors_to_payloads(
                        self._kth_in_own_region(blocks, parts), n_shares, _BOUNDS
                    )
                )
            top_k = materialize(
                top_k_per_query(self._sweep(initial_payloads, n_shares, parts), self.k)
            )
            while parts.stop < self.n_parts:
                parts = range(parts.stop, min(2 * parts.stop, self.n_parts))
                candidates = self._sweep(
                    query_payloads.union(
                        _neighbors_to_payloads(top_k, n_shares, _BEST)
                    ),
                    n_shares,
                    parts,
                )
                previous_top_k, top_k = top_k, materialize(
                    top_k_per_query(candidates.union(top_k.drop("rank")), self.k)
                )
                release(previous_top_k)
            return top_k

    def _kth_in_own_region(self, queries: Blocks, parts: range) -> DataFrame:
        """Return each query's k-th nearest member in its own region, if any. Skewed regions get several query shards."""
        regions = self.regions
        counts = queries.total(
            lambda block: {
                "rows": np.bincount(regions.locate(block["x"]), minlength=len(regions))
            }
        )
        n_shares = np.maximum(count_salt_buckets(counts["rows"], TILE_ROWS), 1)
        offsets = np.cumsum([0, *n_shares])

        def assign_shards(block: Block) -> np.ndarray:
            region_ids = regions.locate(block["x"])
            return offsets[region_ids] + assign_salt_buckets(
                block["key"], n_shares[region_ids]
            )

        offsets_col = lit(offsets.tolist())
        region = col("region")
        shard_ids = sequence(offsets_col[region], offsets_col[region + 1] - 1)
        candidates = self._meet(
            _shard_queries(queries, assign_shards), int(offsets[-1]), parts, shard_ids
        )
        return top_k_per_query(candidates, self.k).where(col("rank") == self.k)

    def _sweep(
        self, query_payloads: DataFrame, n_shares: int, parts: range
    ) -> DataFrame:
        """Find the members of ``parts`` that enter a query's current top k, using one task per partition and shard."""
        return self._meet(
            query_payloads, n_shares, parts, sequence(lit(0), lit(n_shares - 1))
        )

    def _meet(
        self, query_payloads: DataFrame, n_shares: int, parts: range, shard_ids: Column
    ) -> DataFrame:
        """Search ``parts``, replicating each member payload to the query shards in its ``shard_ids`` array."""
        members = self.members.where(
            col("part").between(parts[0], parts[-1])
        ).withColumn("holds", lit(_MEMBERS))
        replicated = query_payloads.withColumn(
            "part", explode(sequence(lit(parts[0]), lit(parts[-1])))
        ).unionByName(
            members.withColumn("share", explode(shard_ids)), allowMissingColumns=True
        )
        tasks = replicated.selectExpr(
            f"(part - {parts[0]}) * {n_shares} + share AS task",
            "holds",
            "region",
            "rows",
        )
        sorted_tasks = tasks.repartitionById(
            len(parts) * n_shares, "task"
        ).sortWithinPartitions("task", "holds", "region")
        search = partial(
            _search_partitions, width=len(self.features), k=self.k, tile_rows=TILE_ROWS
        )
        return sorted_tasks.mapInArrow(search, NEIGHBOR_SCHEMA)

    def _add_probability(self, df: DataFrame) -> DataFrame:
        votes = (
            self.nearest(df)
            .groupBy(col("key").alias(self.key))
            .agg(
                avg("neighbor_label").alias("probability"),
                F.max("distance").alias("farthest_distance"),
            )
        )
        return df.join(votes, self.key).select(
            *map(quoted, df.columns), "probability", "farthest_distance"
        )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("key").orderBy("distance", "neighbor")
    return candidates.withColumn("rank", row_number().over(distance_window)).where(
        col("rank") <= k
    )


def nearest_pairs(
    queries: np.ndarray,
    members: np.ndarray,
    member_keys: np.ndarray,
    k: int,
    bounds: np.ndarray | float = np.inf,
) -> NeighborPairs:
    """Return each query's k nearest members, excluding those clearly beyond its distance bound.

    A matrix product selects candidate pairs, whose exact distances are then computed element-wise.
    """
    eligible_idx = _prune_duplicate_points(members, member_keys, k)

    def rerank(query: np.ndarray, candidate: np.ndarray) -> NeighborPairs:
        distance = np.sqrt(
            np.square(queries[query] - members[eligible_idx[candidate]]).sum(axis=1)
        )
        return select_top_k_pairs(
            [NeighborPairs(query, eligible_idx[candidate], distance)], member_keys, k
        )

    bounds = np.broadcast_to(bounds, len(queries))
    if np.isfinite(bounds).all():
        candidate_batches = find_pairs_within_bounds(
            queries, members[eligible_idx], bounds
        )
    else:
        candidate_batches = _find_candidate_pairs(
            queries, members[eligible_idx], k, bounds
        )
    return select_top_k_pairs(
        (rerank(*pairs) for pairs in candidate_batches), member_keys, k
    )


def select_top_k_pairs(
    candidates: Iterable[NeighborPairs], member_keys: np.ndarray, k: int
) -> NeighborPairs:
    empty = NeighborPairs(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    query, member, distance = map(np.concatenate, zip(empty, *candidates))
    order = np.lexsort([member_keys[member], distance, query])
    top_k_idx = order[_first_k_per_group_mask(query[order], k)]
    return NeighborPairs(query[top_k_idx], member[top_k_idx], distance[top_k_idx])


def search_tile(
    query_payloads: pa.Table,
    member_payloads: pa.Table,
    width: int,
    k: int,
    search: Callable[..., NeighborPairs] = nearest_pairs,
) -> pa.Table:
    """Run ``search`` on the unpacked query and member payloads and return the pairs as ``NEIGHBOR_SCHEMA`` rows."""
    queries, members = (
        unpack_payloads(payloads["vectors"], np.float64, width)
        for payloads in (query_payloads, member_payloads)
    )
    member_keys = unpack_payloads(member_payloads["keys"], np.int64)
    query, member, distance = search(queries, members, member_keys, k)
    return pa.table(
        {
            "key": unpack_payloads(query_payloads["keys"], np.int64)[query],
            "neighbor": member_keys[member],
            "distance": distance,
            "neighbor_label": unpack_payloads(member_payloads["labels"], np.int32)[
                member
            ],
        }
    )


def _fit_regions(members: Blocks, width: int) -> Regions:
    step = max(1, members.n_rows // SAMPLE_ROWS)
    payloads = members.to_frame(
        lambda block: [{"rows": [block["x"][::step].tobytes()]}], "rows binary"
    )
    return Regions.of(
        unpack_payloads(
            payloads.limit(SAMPLE_ROWS).toArrow()["rows"], np.float64, width
        ),
        SAMPLE_ROWS_PER_REGION,
    )


def _search_partitions(
    batches: Iterator[pa.RecordBatch], width: int, k: int, tile_rows: int
) -> Iterator[pa.RecordBatch]:
    point_dtype = _point_dtype(width)
    for _, payloads in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("task")
    ):
        queries = np.empty(0, point_dtype)
        top_k = previous_top_k = initial_bounds = np.empty(0, _NEIGHBOR_DTYPE)
        for payload_type, group in groupby(payloads, itemgetter("holds")):
            buffers = map(itemgetter("rows"), group)
            if payload_type == _QUERIES:
                queries = np.frombuffer(b"".join(buffers), point_dtype)
                queries = queries[np.argsort(queries["key"])]
            elif payload_type == _BOUNDS:
                initial_bounds = np.frombuffer(b"".join(buffers), _NEIGHBOR_DTYPE)
            elif payload_type == _BEST:
                top_k = previous_top_k = np.sort(
                    np.frombuffer(b"".join(buffers), _NEIGHBOR_DTYPE),
                    order=["key", "distance"],
                )
            else:
                first_tile_rows = (
                    tile_rows
                    if len(initial_bounds) == len(queries)
                    else FIRST_TILE_ROWS
                )
                for tile in _coalesce_buffers(
                    buffers,
                    first_tile_rows * point_dtype.itemsize,
                    tile_rows * point_dtype.itemsize,
                ):
                    top_k = _update_top_k(
                        top_k,
                        initial_bounds,
                        queries,
                        np.frombuffer(tile, point_dtype),
                        k,
                    )
        new_neighbors = top_k[~np.isin(top_k["neighbor"], previous_top_k["neighbor"])]
        yield pa.record_batch(
            {
                name: np.ascontiguousarray(new_neighbors[name])
                for name in _NEIGHBOR_DTYPE.names
            }
        )


def _update_top_k(
    top_k: np.ndarray,
    initial_bounds: np.ndarray,
    queries: np.ndarray,
    members: np.ndarray,
    k: int,
) -> np.ndarray:
    """Merge one tile of members into ``top_k``. Both ``top_k`` and the result are sorted by query and distance.

    A query's row in ``initial_bounds`` is its k-th nearest within a subset of the members, which caps its search radius.
    """
    query_idx = np.searchsorted(queries["key"], top_k["key"])
    bounds = np.full(len(queries), np.inf)
    is_kth = ~_first_k_per_group_mask(query_idx, k - 1)
    bounds[query_idx[is_kth]] = top_k["distance"][is_kth]
    np.minimum.at(
        bounds,
        np.searchsorted(queries["key"], initial_bounds["key"]),
        initial_bounds["distance"],
    )
    query, member, distance = nearest_pairs(
        queries["x"], np.ascontiguousarray(members["x"]), members["key"], k, bounds
    )
    candidate_cols = [
        queries["key"][query],
        members["key"][member],
        distance,
        members["label"][member],
    ]
    merged = np.concatenate([top_k, np.rec.fromarrays(candidate_cols, _NEIGHBOR_DTYPE)])
    merged = merged[np.lexsort([merged["neighbor"], merged["distance"], merged["key"]])]
    return merged[_first_k_per_group_mask(merged["key"], k)]


def _coalesce_buffers(
    buffers: Iterable[bytes], n_bytes: int, max_target_bytes: int
) -> Iterator[bytearray]:
    """Concatenate buffers into chunks whose target size starts at ``n_bytes`` and doubles up to ``max_target_bytes``."""
    chunk = bytearray()
    for buffer in buffers:
        chunk += buffer
        if len(chunk) >= min(n_bytes, max_target_bytes):
            yield chunk
            chunk, n_bytes = bytearray(), 2 * len(chunk)
    if chunk:
        yield chunk


def _shard_queries(
    queries: Blocks, assign_shards: Callable[[Block], np.ndarray]
) -> DataFrame:
    def pack_queries(block: Block) -> Iterator[dict]:
        yield pack_groups(
            {"share": assign_shards(block), "holds": _QUERIES},
            rows=_block_to_points(block, 0),
        )

    return queries.to_frame(pack_queries, "share int, holds int, rows binary")


def _neighbors_to_payloads(
    neighbors: DataFrame, n_shares: int, holds: int
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.rec.fromarrays(
                [batch[name].to_numpy() for name in _NEIGHBOR_DTYPE.names],
                _NEIGHBOR_DTYPE,
            )
            yield pa.record_batch(
                pack_groups(
                    {
                        "share": assign_salt_buckets(rows["key"], n_shares),
                        "holds": holds,
                    },
                    rows=rows,
                )
            )

    payloads = neighbors.mapInArrow(pack_batches, "share long, holds long, rows binary")
    return payloads.selectExpr("int(share)", "int(holds)", "rows")


def _block_to_points(block: Block, labels: np.ndarray | int) -> np.ndarray:
    points = np.empty(len(block["key"]), _point_dtype(block["x"].shape[1]))
    points["key"], points["label"], points["x"] = block["key"], labels, block["x"]
    return points


def _point_dtype(width: int) -> np.dtype:
    return np.dtype([("key", "<i8"), ("label", "<i8"), ("x", "<f8", (width,))])


def _num_partitions(n_rows: int, rows_per_partition: int) -> int:
    return max(MIN_PARTITIONS, math.ceil(n_rows / rows_per_partition))


def _first_k_per_group_mask(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first k entries of each group in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < k


def _prune_duplicate_points(
    members: np.ndarray, keys: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the members with the k lowest keys for each distinct feature vector.

    Further duplicates can never reach the top k and would only inflate every candidate list.
    """
    _, group_ids = np.unique(
        members.view(f"V{members.itemsize * members.shape[1]}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort([keys, group_ids])
    return order[_first_k_per_group_mask(group_ids[order], k)]


def _find_candidate_pairs(
    queries: np.ndarray, members: np.ndarray, k: int, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of the (query, member) pairs that a matrix product cannot prune, allowing for rounding error."""
    squared_norms = np.square(queries).sum(axis=1)
    augmented_queries = np.column_stack([queries, squared_norms, np.ones(len(queries))])
    augmented_members = np.vstack(
        [-2 * members.T, np.ones(len(members)), np.square(members).sum(axis=1)]
    )
    segment_starts = np.arange(
        0, len(members), max(len(members) // max(SHORTLIST_SEGMENTS, k), 1)
    )
    kth = min(k, len(segment_starts)) - 1
    for rows in row_slices(len(queries), len(members)) if len(members) else ():
        approx_sq_distances = augmented_queries[rows] @ augmented_members
        thresholds = np.partition(
            np.minimum.reduceat(approx_sq_distances, segment_starts, axis=1),
            kth,
            axis=1,
        )[:, kth]
        np.minimum(thresholds, np.square(bounds[rows]), out=thresholds)
        thresholds += 1e-9 * (1 + thresholds + squared_norms[rows])
        query, member = np.divmod(
            np.flatnonzero(approx_sq_distances <= thresholds[:, None]), len(members)
        )
        yield query + rows.start, member

"""Approximate nearest-neighbour search with a two-level k-means index.

A bounded number of coarse regions determines which tasks a query is routed to. Each region's rows are salted into
partitions (``part``) of bounded size, and each partition is clustered into small cells whose centroids are stored with
it. Cell size is therefore independent of table size. A query probes its nearest regions, then the nearest cells in
each of their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardrisk.estimators import require_features
from wardrisk.models.base import TrainingSet, sample_features
from wardrisk.models.cells import VoronoiCells
from wardrisk.models.neighbors import (
    NEIGHBOR_SCHEMA,
    NeighborPairs,
    top_k_per_query,
    select_top_k_pairs,
    nearest_pairs,
    search_tile,
)
from wardrisk.models.numerics import row_slices
from wardrisk.operators.blocks import Block, Blocks, Summary
from wardrisk.operators.parcels import (
    assign_salt_buckets,
    pack_groups,
    count_salt_buckets,
    unpack_payloads,
)
from wardrisk.sources.tables import create_small_table
from wardrisk.workspace import ScratchScope, materialize

# Region centroids are serialized with every task, so their number is capped. Beyond the cap, regions get more partitions.
MAX_REGIONS = 4_096
PART_ROWS = 32_768
SHARE_ROWS = 32_768

# Number of sampled queries whose exact neighbours are used to tune how many regions and cells to probe.
TRIAL_QUERIES = 512

_PAYLOAD_SCHEMA = "region int, part int, keys binary, labels binary, vectors binary"


def approximate_neighbors(
    data: TrainingSet,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.9,
    cell_rows: int = 128,
    seed: int = 42,
) -> DataFrame:
    """Return k training rows per query, of which a fraction of about ``recall`` are among the true k nearest.

    The columns are key, neighbor, distance, neighbor_label and rank. Distances are exact.
    """
    require_features(queries, data.features)
    sample_queries = sample_features(
        queries, data.roles.key, data.features, TRIAL_QUERIES, seed
    )
    if not len(sample_queries):
        return top_k_per_query(
            create_small_table(queries.sparkSession, [], NEIGHBOR_SCHEMA), k
        )
    with ScratchScope() as scratch, Blocks.of(
        queries, data.roles.key, data.features
    ) as blocks:
        index = CellIndex.build(data, cell_rows, seed)
        return scratch.keep(
            top_k_per_query(
                index.search(blocks, k, *index.reach_for(sample_queries, k, recall)), k
            )
        )


@dataclass(frozen=True)
class CellIndex:
    """Two-level index. ``parts`` has one row per region partition, with its points and its cells' centroids and sizes."""

    regions: VoronoiCells
    parts: DataFrame

    @classmethod
    def build(cls, data: TrainingSet, cell_rows: int, seed: int) -> CellIndex:
        n_rows = data.blocks.n_rows
        width = len(data.features)
        n_regions = math.ceil(max(math.sqrt(n_rows / cell_rows), n_rows / PART_ROWS))
        regions = VoronoiCells.fit(data, min(n_regions, MAX_REGIONS), seed)
        n_parts = count_salt_buckets(regions.sizes, PART_ROWS)

        def pack_block(block: Block) -> Iterator[dict]:
            region_ids = regions.homes(block["x"])
            group_keys = {
                "region": region_ids,
                "part": assign_salt_buckets(block["key"], n_parts[region_ids]),
            }
            yield pack_groups(
                group_keys,
                keys=block["key"],
                labels=block["y"].astype(np.int32),
                vectors=block["x"],
            )

        def cluster_partition(payloads: pa.Table) -> pa.Table:
            keys = unpack_payloads(payloads["keys"], np.int64)
            labels = unpack_payloads(payloads["labels"], np.int32)
            key_order = np.argsort(keys)
            x = unpack_payloads(payloads["vectors"], np.float64, width)[key_order]
            cells = VoronoiCells.of(x, keys[key_order], math.ceil(len(x) / cell_rows))
            arrays = {
                "keys": keys[key_order],
                "labels": labels[key_order],
                "vectors": x,
            } | vars(cells)
            group_keys = {name: payloads[name][:1] for name in ("region", "part")}
            return pa.table(
                group_keys
                | {name: [values.tobytes()] for name, values in arrays.items()}
            )

        grouped = data.blocks.to_frame(pack_block, _PAYLOAD_SCHEMA).groupBy(
            "region", "part"
        )
        return cls(
            regions,
            materialize(
                grouped.applyInArrow(
                    cluster_partition,
                    f"{_PAYLOAD_SCHEMA}, centres binary, sizes binary",
                )
            ),
        )

    def reach_for(self, trials: np.ndarray, k: int, recall: float) -> tuple[int, int]:
        """Return the cheapest (regions, cells per partition) probe counts that achieve ``recall`` on ``trials``."""
        width = trials.shape[1]

        def find_exact_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                cells = _deserialize_cells(part, width)
                keys = unpack_payloads(part["keys"], np.int64)
                x = unpack_payloads(part["vectors"], np.float64, width)
                query, member, distance = nearest_pairs(trials, x, keys, k)
                region = np.full(len(query), part["region"][0].as_py())
                cell_rank = cells.ranks(trials)
                columns = [
                    query,
                    keys[member],
                    distance,
                    region,
                    cell_rank[query, cells.homes(x[member])],
                ]
                yield pa.record_batch(
                    columns,
                    names=["key", "neighbor", "distance", "region", "cell_rank"],
                )

        schema = "key bigint, neighbor bigint, distance double, region bigint, cell_rank bigint"
        exact_df = top_k_per_query(
            self.parts.mapInArrow(find_exact_neighbors, schema), k
        ).select("key", "region", "cell_rank")
        query_idx, region, cell_ranks = np.array(exact_df.collect()).T
        region_ranks = self.regions.ranks(trials)[query_idx, region]
        min_hits = math.ceil(recall * len(query_idx))
        probe_options = (
            (int(rank) + 1, np.sort(cell_ranks[region_ranks <= rank]))
            for rank in np.unique(region_ranks)
        )
        return min(
            (
                (n, int(ranks[min_hits - 1]) + 1)
                for n, ranks in probe_options
                if len(ranks) >= min_hits
            ),
            key=math.prod,
        )

    def search(
        self, queries: Blocks, k: int, n_regions: int, n_cells: int
    ) -> DataFrame:
        """Return each query's top k per probed partition. A region's queries are salted into bounded shards (``share``)."""
        spark = self.parts.sparkSession
        regions = self.regions
        width = self.regions.centres.shape[1]

        def route_queries(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for rows in row_slices(
                len(block["key"]), len(regions.sizes) + n_regions * width
            ):
                row, region = np.nonzero(
                    regions.nearest(block["x"][rows], n_regions, k)
                )
                yield row + rows.start, region

        def count_queries_per_region(block: Block) -> Summary:
            return {
                "visitors": sum(
                    np.bincount(region, minlength=len(regions.sizes))
                    for _, region in route_queries(block)
                )
            }

        n_shards = count_salt_buckets(
            queries.total(count_queries_per_region)["visitors"], SHARE_ROWS
        )

        def pack_queries(block: Block) -> Iterator[dict]:
            for row, region in route_queries(block):
                group_keys = {
                    "region": region,
                    "share": assign_salt_buckets(block["key"][row], n_shards[region]),
                }
                yield pack_groups(
                    group_keys, keys=block["key"][row], vectors=block["x"][row]
                )

        def replicate_and_group(payloads: DataFrame, salt_col: str, counts: np.ndarray):
            """Replicate each payload per partition or shard of its region. At most MAX_REGIONS counts are broadcast."""
            copies = create_small_table(
                spark, enumerate(counts.tolist()), "region int, copies int"
            ).where("copies > 0")
            salts = expr("explode(sequence(0, copies - 1))")
            replicated = payloads.join(broadcast(copies), "region").withColumn(
                salt_col, salts
            )
            return replicated.groupBy("region", "part", "share")

        def probe(query_payloads: pa.Table, part: pa.Table) -> pa.Table:
            def search_nearest_cells(
                x: np.ndarray, members: np.ndarray, keys: np.ndarray, k: int
            ) -> NeighborPairs:
                cells = _deserialize_cells(part, width)
                candidates = []
                cell_ids = cells.homes(members)
                probe_mask = cells.nearest(x, n_cells, k)
                for cell in np.flatnonzero(probe_mask.any(axis=0)):
                    query_idx = np.flatnonzero(probe_mask[:, cell])
                    member_idx = np.flatnonzero(cell_ids == cell)
                    query, member, distance = nearest_pairs(
                        x[query_idx], members[member_idx], keys[member_idx], k
                    )
                    candidates.append(
                        NeighborPairs(query_idx[query], member_idx[member], distance)
                    )
                return select_top_k_pairs(candidates, keys, k)

            return search_tile(query_payloads, part, width, k, search_nearest_cells)

        routed_queries = queries.to_frame(
            pack_queries, "region int, share int, keys binary, vectors binary"
        )
        routed_queries = replicate_and_group(
            routed_queries, "part", count_salt_buckets(regions.sizes, PART_ROWS)
        )
        return routed_queries.cogroup(
            replicate_and_group(self.parts, "share", n_shards)
        ).applyInArrow(probe, NEIGHBOR_SCHEMA)


def _deserialize_cells(part: pa.Table | pa.RecordBatch, width: int) -> VoronoiCells:
    return VoronoiCells(
        unpack_payloads(part["centres"], np.float64, width),
        unpack_payloads(part["sizes"], np.int64),
    )

"""The training rows of a forest, and their way to the tasks that need them.

Rows lie in parcels. At first every parcel serves all tops. When the tops have grown so many nodes that a task would
hold only a few rows of each, every top gets a copy of its own, dealt by node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardrisk.models.numerics import row_slices
from wardrisk.models.trees import Binning, Tree
from wardrisk.operators.blocks import Block, Blocks
from wardrisk.operators.parcels import (
    assign_salt_buckets,
    group_indices_by_value,
    count_salt_buckets,
    unpack_payloads,
)
from wardrisk.workspace import checkpoint, release

# In place of a top's number: the parcel serves all tops.
ALL_TOP_TREES = -1

# About how many rows a task gets when they are dealt by node, and how many it tallies or addresses together.
DEALT_ROWS = 1_000_000
ROWS_PER_BATCH = 1 << 18

_PAYLOAD_SCHEMA = "task int, top int, rows binary"


class RoutingTable(NamedTuple):
    """For each top and node: the first task that its rows go to, or -1, and over how many tasks they are spread."""

    trees: Mapping[int, Tree]
    tasks: Mapping[int, np.ndarray]
    shares: Mapping[int, np.ndarray]
    n_tasks: int

    @classmethod
    def packing(
        cls,
        trees: Mapping[int, Tree],
        sizes: Iterable[tuple[int, int, int]],
        room: int,
        divisible: bool = False,
    ) -> RoutingTable:
        """Fill tasks of ``room`` rows with (top, node, rows) in order. A larger node is spread if it is divisible."""
        tasks = {top: np.full(len(tree), -1, np.int32) for top, tree in trees.items()}
        shares = {top: np.ones(len(tree), np.int32) for top, tree in trees.items()}
        n_tasks = free = 0
        for top, node, n_rows in sizes:
            if n_rows > free:
                shares[top][node] = count_salt_buckets(n_rows, room) if divisible else 1
                n_tasks = n_tasks + int(shares[top][node])
                free = room
            tasks[top][node], free = n_tasks - shares[top][node], free - n_rows
        return cls(trees, tasks, shares, n_tasks)

    def tops_of(self, task: int) -> list[int]:
        return [top for top, tasks in self.tasks.items() if task in tasks]


class ForestRows:
    """Binned rows, checkpointed and cached. A ``with`` statement frees them.

    ``copies(keys, top)`` tells how often a top counts each row. A row that it does not count is not sent for it.
    """

    def __init__(
        self,
        blocks: Blocks,
        binning: Binning,
        copies: Callable[[np.ndarray, int], np.ndarray],
    ) -> None:
        width = len(binning.cuts)

        def binned(block: Block) -> Iterator[dict]:
            rows = np.empty(len(block["key"]), _row_dtype(width))
            rows["bins"], rows["label"], rows["key"] = (
                binning.apply(block["x"]),
                block["y"],
                block["key"],
            )
            yield _make_payload(0, ALL_TOP_TREES, rows)

        self._width, self._copies = width, copies
        self._parcels = checkpoint(blocks.to_frame(binned, _PAYLOAD_SCHEMA)).persist()

    def __enter__(self) -> ForestRows:
        return self

    def __exit__(self, *error: object) -> None:
        release(self._parcels.unpersist())

    def broadcast(self, value: Any) -> Broadcast:
        return self._parcels.sparkSession.sparkContext.broadcast(value)

    def to_frame(
        self, emit: Callable[[int, np.ndarray], Iterable[dict]], schema: str
    ) -> DataFrame:
        """The batches of named columns that ``emit`` makes of a top, or ``ALL_TOPS``, and some of its rows."""
        struct = StructType.fromDDL(schema)
        width = self._width
        arrow_schema = to_arrow_schema(struct)

        def emit_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for served, rows in (
                each
                for batch in batches
                for each in group_rows_by_top_tree(batch, width)
            ):
                for some in row_slices(len(rows), 1, ROWS_PER_BATCH):
                    yield from (
                        pa.RecordBatch.from_pydict(each, arrow_schema)
                        for each in emit(served, rows[some])
                    )

        return self._parcels.mapInArrow(emit_each, struct)

    def deal_by_node(
        self, trees: Mapping[int, Tree], sizes: Iterable[tuple[int, int, int]]
    ) -> None:
        """Bring together the rows of each listed (top, node, rows), and drop those of the other nodes."""
        routes = self.broadcast(
            RoutingTable.packing(trees, sizes, DEALT_ROWS, divisible=True)
        )
        dealt = checkpoint(self._send(_payloads_per_top_tree, routes)).persist()
        release(self._parcels.unpersist())
        routes.destroy()
        self._parcels = dealt

    def by_task(
        self, routes: Broadcast, emit: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        """The records that ``emit`` makes of a task of some ``Routes``, a top or ``ALL_TOPS``, and all its rows there.

        A row that serves all tops goes to a task only once. The task keeps one copy of it, and none of the records. It
        is told how much will arrive, because a buffer that grows leaves its earlier sizes behind on the worker's heap.
        """
        struct = StructType.fromDDL(schema)
        row_type = _row_dtype(self._width)
        arrow_schema = to_arrow_schema(struct)

        def emit_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parcels = (each for batch in batches for each in batch.to_pylist())
            for (task, top, n_bytes), own in groupby(
                parcels, itemgetter("task", "top", "n_bytes")
            ):
                for record in emit(
                    task,
                    top,
                    _concat_buffers(map(itemgetter("rows"), own), n_bytes).view(
                        row_type
                    ),
                ):
                    yield pa.record_batch([[value] for value in record], arrow_schema)

        arriving = F.sum(length("rows")).over(Window.partitionBy("task", "top"))
        announced = self._send(_payloads_per_task, routes).withColumn(
            "n_bytes", arriving
        )
        return announced.sortWithinPartitions("task", "top").mapInArrow(
            emit_each, struct
        )

    def _send(
        self, pack: Callable[..., Iterator[dict]], routes: Broadcast
    ) -> DataFrame:
        copies = self._copies

        def destinations(
            served: int, rows: np.ndarray
        ) -> Iterator[tuple[int, int, np.ndarray]]:
            bins, (trees, tasks, shares, _) = (
                np.ascontiguousarray(rows["bins"]),
                routes.value,
            )
            for top in trees if served == ALL_TOP_TREES else [served]:
                nodes = trees[top].locate(bins)
                # All these rows of a node take the same share, so that parcels do not get ever smaller.
                task_of_node = tasks[top] + assign_salt_buckets(
                    rows["key"].min(keepdims=True), shares[top]
                )
                counted = np.flatnonzero(
                    (copies(rows["key"], top) > 0) & (task_of_node[nodes] >= 0)
                )
                yield from (
                    (task, top, counted[own])
                    for task, own in group_indices_by_value(
                        task_of_node[nodes[counted]]
                    )
                )

        parcels = self.to_frame(
            lambda served, rows: pack(served, rows, destinations(served, rows)),
            _PAYLOAD_SCHEMA,
        )
        return parcels.repartitionById(max(routes.value.n_tasks, 1), "task")


def group_rows_by_top_tree(
    parcels: pa.Table | pa.RecordBatch, n_features: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each top that the parcels serve, with the "bins", "label" and "key" of its rows."""
    for top, own in group_indices_by_value(parcels["top"].to_numpy() - ALL_TOP_TREES):
        yield top + ALL_TOP_TREES, unpack_payloads(
            parcels["rows"].take(own), _row_dtype(n_features)
        )


def _concat_buffers(contents: Iterable[bytes], n_bytes: int) -> np.ndarray:
    gathered, at = np.empty(n_bytes, np.uint8), 0
    for content in contents:
        gathered[at : at + len(content)] = np.frombuffer(content, np.uint8)
        at += len(content)
    return gathered


def _payloads_per_top_tree(
    served: int, rows: np.ndarray, destinations: Iterable[tuple]
) -> Iterator[dict]:
    return (_make_payload(task, top, rows[own]) for task, top, own in destinations)


def _payloads_per_task(
    served: int, rows: np.ndarray, destinations: Iterable[tuple]
) -> Iterator[dict]:
    wanted = defaultdict(list)
    for task, _, own in destinations:
        wanted[task].append(own.astype(np.int32))
    return (
        _make_payload(task, served, rows[np.unique(np.concatenate(parts))])
        for task, parts in wanted.items()
    )


def _make_payload(task: int, top: int, rows: np.ndarray) -> dict:
    return {"task": [task], "top": [top], "rows": [rows.tobytes()]}


def _row_dtype(n_features: int) -> np.dtype:
    return np.dtype([("bins", "u1", (n_features,)), ("label", "u1"), ("key", "<i8")])

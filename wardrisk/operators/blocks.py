"""A numeric table stored as a DataFrame of bounded-size row blocks, for iterative model fitting.

In each iteration, every block produces fixed-size partial aggregates (gradients, histograms, moments), Spark combines
them, and the total determines the next step. Rows never leave the executors. Packing them once avoids converting
individual values between the JVM and Arrow on every pass.

Rows are hash-partitioned into blocks by a unique key and sorted by it. Blocks are therefore balanced regardless of the
data, and independent of the input's order and partitioning, so fits are exactly reproducible.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, MapType, StringType, StructType

from wardrisk.functions.arrays import feature_array, to_matrix
from wardrisk.functions.sql_text import quoted
from wardrisk.workspace import checkpoint, release, ship_package

# Named arrays. A block has "key", "x" (rows by features, NaN for missing values) and any per-row state a fit needs.
Block = Summary = dict[str, np.ndarray]
Combine = Callable[[Summary, Summary], Summary]

# Use small blocks until there are enough to keep a few executors busy, then slightly larger ones. A fit may allocate
# tens of kilobytes per row of a block, so large tables get more blocks, which each task processes sequentially.
SMALL_BLOCK_ROWS = 6_144
TARGET_NUM_BLOCKS = 32
LARGE_BLOCK_ROWS = 8_192
MAX_BLOCKS_PER_TASK = 128

# A task that writes or reads a checkpoint keeps up to a hundred blocks on the heap, so wide blocks need more tasks.
WIDENED_BYTES_PER_TASK = 192 << 20

# By default, Spark sends a Python worker dozens of blocks per batch. This limit applies unless one is already set.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Maximum number and total size of the summaries sent to any one process.
FAN_IN = 32
FAN_IN_BYTES = 256 << 20

# A fit makes hundreds of passes, so each collects only a few summaries, unless more fit within COLLECTED_BYTES.
MAX_COLLECTED_SUMMARIES = 3
COLLECTED_BYTES = 2 << 20

_SCHEMA = (
    StructType()
    .add("number", "integer")
    .add("arrays", MapType(StringType(), BinaryType()))
)
_ARROW_SCHEMA = to_arrow_schema(_SCHEMA)


def add_up(first: Summary, second: Summary) -> Summary:
    return {name: first[name] + second[name] for name in first}


class Blocks:
    """Row blocks, stored one per DataFrame row. Use as a context manager to release the cache and its checkpoint.

    Blocks are checkpointed to shared storage before caching, so recovering from a lost executor takes only one read.
    """

    def __init__(
        self, packed: DataFrame, n_rows: int, n_blocks: int, n_tasks: int
    ) -> None:
        self.df = checkpoint(packed).persist()
        self.n_rows = n_rows
        self.n_blocks = n_blocks
        self.n_tasks = n_tasks

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        row_bytes: int = 0,
        **columns: str,
    ) -> Blocks:
        """Pack ``df`` into blocks. ``key`` is a unique integer column; ``columns`` maps extra block entries to columns.

        If a fit will widen the blocks, pass the resulting row size as ``row_bytes``.
        """
        ship_package(df.sparkSession)
        if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
            df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        n_rows, n_features = df.count(), len(features)
        n_blocks = max(
            2,
            min(ceil(n_rows / SMALL_BLOCK_ROWS), TARGET_NUM_BLOCKS),
            ceil(n_rows / LARGE_BLOCK_ROWS),
        )
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = max(
            1, ceil(n_rows * row_bytes / (n_cores * WIDENED_BYTES_PER_TASK))
        )
        n_tasks = min(
            n_blocks,
            max(tasks_per_core * n_cores, ceil(n_blocks / MAX_BLOCKS_PER_TASK)),
        )

        def pack_block(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("key")
            block = {name: rows[name].to_numpy() for name in ("key", *columns)} | {
                "x": to_matrix(rows["x"], n_features)
            }
            return pa.Table.from_batches(
                [_serialize_block(rows["number"][0].as_py(), block)]
            )

        bucketed_df = df.selectExpr(
            f"int(pmod(hash({quoted(key)}), {n_blocks})) AS number",
            f"bigint({quoted(key)}) AS key",
            f"{feature_array(features)} AS x",
            *(f"{quoted(column)} AS {name}" for name, column in columns.items()),
        )
        packed = (
            bucketed_df.repartitionById(n_tasks, "number")
            .groupBy("number")
            .applyInArrow(pack_block, _SCHEMA)
        )
        return cls(packed, n_rows, n_blocks, n_tasks)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        release(self.df.unpersist())

    def derive(self, transform: Callable[[Block], Block]) -> Blocks:
        """Apply ``transform`` to each block and return the results as new, separately cached blocks."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for number, block in _deserialize_blocks(batches):
                yield _serialize_block(number, transform(block))

        return Blocks(
            self.df.mapInArrow(transform_partition, _SCHEMA),
            self.n_rows,
            self.n_blocks,
            self.n_tasks,
        )

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace every block with ``transform(block)``."""
        transformed = self.derive(transform)
        self.release()
        self.df = transformed.df

    def total(
        self,
        summarize: Callable[[Block], Summary],
        combine: Combine = add_up,
        n_bytes: int = 1,
        conclude: Callable[[Summary], Summary] = dict,
    ) -> Summary:
        """Summarize every block and tree-reduce the results in one pass. Summary size must not grow with the row count.

        Summaries are combined within each task and then in small groups, always in block order, so that floating-point
        sums are reproducible. For large summaries, pass their size as ``n_bytes``. This lowers the fan-in and moves the
        final reduction to the executors, so only the result of applying ``conclude`` to the total is collected.
        """
        if self.n_rows == 0:
            raise ValueError("there are no rows to learn from")

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if reduced := _reduce_summaries(
                (
                    (number, summarize(block))
                    for number, block in _deserialize_blocks(batches)
                ),
                combine,
            ):
                yield _serialize_block(*reduced)

        def reduce_group(
            batches: Iterator[pa.RecordBatch], n_groups: int
        ) -> Iterator[pa.RecordBatch]:
            if reduced := _reduce_summaries(_deserialize_blocks(batches), combine):
                number, combined = reduced
                yield _serialize_block(
                    number % n_groups, conclude(combined) if n_groups == 1 else combined
                )

        summaries_df = self.df.mapInArrow(summarize_partition, _SCHEMA)
        n_summaries = self.n_tasks
        fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // n_bytes))
        while n_summaries > min(
            fan_in, max(MAX_COLLECTED_SUMMARIES, COLLECTED_BYTES // n_bytes)
        ):
            n_summaries = ceil(n_summaries / fan_in)
            # Sort each group in Spark so that its Python worker can combine one summary at a time.
            grouped_df = summaries_df.repartitionById(
                n_summaries, col("number") % n_summaries
            )
            reduce_partition = partial(reduce_group, n_groups=n_summaries)
            summaries_df = grouped_df.sortWithinPartitions("number").mapInArrow(
                reduce_partition, _SCHEMA
            )
            if n_summaries == 1:
                return _reduce_in_order(summaries_df.toArrow(), combine)
        return conclude(_reduce_in_order(summaries_df.toArrow(), combine))

    def to_frame(
        self, emit: Callable[[Block], Iterable[Mapping[str, Any]]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the batches of named columns that ``emit`` yields for each block."""
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in _deserialize_blocks(batches):
                for columns in emit(block):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

        return self.df.mapInArrow(emit_batches, spark_schema)


def _serialize_block(number: int, arrays: Block) -> pa.RecordBatch:
    """Serialize a block as one DataFrame row, with each array in NumPy's ``.npy`` format."""
    entries = []
    for name, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        entries.append((name, buffer.getvalue()))
    return pa.RecordBatch.from_pydict(
        {"number": [number], "arrays": [entries]}, _ARROW_SCHEMA
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for number, entries in zip(batch["number"].to_pylist(), batch["arrays"]):
            names, payloads = entries.values.flatten()
            arrays = (
                np.load(pa.BufferReader(payload.as_buffer())) for payload in payloads
            )
            yield number, dict(zip(names.to_pylist(), arrays))


def _reduce_summaries(
    summaries: Iterator[tuple[int, Summary]], combine: Combine
) -> tuple[int, Summary] | None:
    """Return the first block number and the combination of all summaries, or None if there are none."""
    for number, combined in summaries:
        for _, summary in summaries:
            combined = combine(combined, summary)
        return number, combined
    return None


def _reduce_in_order(rows: pa.Table, combine: Combine) -> Summary:
    sorted_rows = (
        rows.slice(idx, 1)
        for idx in np.argsort(rows["number"].to_numpy(), kind="stable")
    )
    _, combined = _reduce_summaries(
        _deserialize_blocks(batch for row in sorted_rows for batch in row.to_batches()),
        combine,
    )
    return combined

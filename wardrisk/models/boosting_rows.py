"""Training data for a batch of boosted fits: immutable binned features, and margins that change with each tree.

The two are stored separately. Bins are checkpointed to shared storage once. Margins are updated in the cache during the
next pass and checkpointed only periodically. Both tables have one row per block and are co-partitioned, so joining them
needs no shuffle. If an executor is lost, its blocks are reloaded and the trees added since the last checkpoint are
reapplied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardrisk.models.gradient_trees import FullTrees
from wardrisk.models.numerics import row_slices
from wardrisk.models.trees import Binning
from wardrisk.operators.blocks import BATCH_BYTES_SETTING, Block, Blocks
from wardrisk.workspace import checkpoint, release

# Completed trees are sent with each pass until the passes for the next tree would traverse this many of their levels.
# They are then applied to the cached margins.
LEVELS_PER_UPDATE = 48
UPDATES_PER_CHECKPOINT = 8

# Maximum number of (fit, row) pairs that a task materializes at once.
ASSIGNMENTS_PER_BATCH = 1 << 19

# Adaptive execution would discard the partitioning, and a small table would get a broadcast join instead of a
# co-partitioned one.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class NodeAssignments(NamedTuple):
    """Assignments of rows to target nodes, one per (fit, row) pair. An assignment's bins are ``bins[row]``."""

    bins: np.ndarray
    row: np.ndarray
    place: np.ndarray
    margin: np.ndarray
    label: np.ndarray

    def take(self, indices: np.ndarray) -> NodeAssignments:
        return NodeAssignments(
            self.bins, *(values.take(indices) for values in self[1:])
        )


@dataclass(frozen=True)
class FitSpecs:
    """Per-fit settings: fit i uses bin layer ``layers[i]``, holds out fold ``held_out[i]`` and starts at margin ``starts[i]``."""

    layers: np.ndarray
    held_out: np.ndarray
    starts: np.ndarray
    pending: Sequence[FullTrees] = ()

    def visits(
        self, block: Mapping[str, pa.Scalar], route: FullTrees
    ) -> Iterator[NodeAssignments]:
        """Yield a block's node assignments: each fit's training rows that its tree in ``route`` maps to a target node."""
        labels = _values(block["y"], np.uint8)
        folds = _values(block["fold"], np.int16)
        bins = _values(block["bins"], np.uint8).reshape(len(labels), -1)
        n_layers = self.layers.max() + 1
        fits_by_layer = np.argsort(self.layers, kind="stable")
        active_fits = fits_by_layer[(route.value >= 0).any(axis=1)[fits_by_layer]]
        for fit_slice in row_slices(
            len(active_fits), len(labels), ASSIGNMENTS_PER_BATCH
        ):
            fits = active_fits[fit_slice]
            node_indices = self._predict(route, bins, fits)
            assigned = np.flatnonzero(
                (node_indices >= 0) & (folds != self.held_out[fits, None])
            )
            rows = (np.arange(len(labels)) * n_layers + self.layers[fits, None]).take(
                assigned
            )
            margins = self.margins(bins, block["margins"], fits).take(assigned)
            row_bins = bins.reshape(len(labels) * n_layers, -1)
            yield NodeAssignments(
                row_bins,
                rows,
                node_indices.take(assigned),
                margins,
                labels.repeat(n_layers).take(rows),
            )

    def margins(
        self, bins: np.ndarray, stored: pa.Scalar, fits: np.ndarray | slice
    ) -> np.ndarray:
        """Return the stored margins (``starts`` while null) plus the pending trees' predictions, shaped (fits, rows)."""
        if stored.is_valid:
            margins = _values(stored, float).reshape(-1, len(bins))[fits]
        else:
            margins = self.starts[fits, None].repeat(len(bins), axis=1)
        return sum(
            (self._predict(trees, bins, fits) for trees in self.pending), margins
        )

    def _predict(
        self, trees: FullTrees, bins: np.ndarray, fits: np.ndarray | slice
    ) -> np.ndarray:
        features = trees.feature[fits] + self.layers[fits, None] * (
            bins.shape[1] // (self.layers.max() + 1)
        )
        return FullTrees(features, trees.threshold[fits], trees.value[fits]).predict(
            bins
        )


class BoostingRows:
    """The rows of ``blocks``, with one bin layer per binning. Use as a context manager to release the stored data."""

    def __init__(
        self, blocks: Blocks, binnings: Sequence[Binning], fits: FitSpecs
    ) -> None:
        def bin_block(block: Block) -> Iterator[dict]:
            bins = np.stack([binning.apply(block["x"]) for binning in binnings], axis=1)
            arrays = {
                "bins": bins,
                "y": block["y"].astype(np.uint8),
                "fold": block["fold"].astype(np.int16),
            }
            yield {name: [values.tobytes()] for name, values in arrays.items()}

        self.fits = fits
        self.n_rows = blocks.n_rows
        self.n_tasks = blocks.n_tasks
        # A new session does not inherit the batch size limit for Python workers.
        settings = _STATIC_PLAN_CONF | {
            BATCH_BYTES_SETTING: blocks.df.sparkSession.conf.get(BATCH_BYTES_SETTING)
        }
        binned_df = _with_settings(
            blocks.to_frame(bin_block, "bins binary, y binary, fold binary"), settings
        )
        self.spark = binned_df.sparkSession
        index_in_partition = monotonically_increasing_id() % (1 << 33)
        indexed_df = binned_df.withColumn(
            "number",
            (spark_partition_id() + index_in_partition * self.n_tasks).cast("int"),
        )
        self._bins = self._store(indexed_df)
        self._margins: DataFrame | None = None
        self._cached = [
            self._bins.withColumn("margins", lit(None).cast("binary")).persist()
        ]
        self._updates: list[Broadcast] = []
        self._n_passes = 0

    def __enter__(self) -> BoostingRows:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget_margins()
        release(self._bins)

    def visit(
        self,
        route: FullTrees,
        func: Callable[[Iterator[NodeAssignments]], Iterable[Mapping[str, Any]]],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to each partition's node assignments in one pass. It must yield batches of named columns."""
        fits = self.fits
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch.to_struct_array())
            for columns in func(
                assignments
                for block in blocks
                for assignments in fits.visits(block, route)
            ):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

        self._n_passes += 1
        return self._cached[-1].mapInArrow(process_partition, schema)

    def add(self, trees: FullTrees) -> None:
        """Add the predictions of each fit's next tree to the margins."""
        self.fits = replace(self.fits, pending=(*self.fits.pending, trees))
        n_passes, self._n_passes = self._n_passes, 0
        if n_passes * len(self.fits.pending) * trees.depth < LEVELS_PER_UPDATE:
            return
        fits_broadcast = self.spark.sparkContext.broadcast(self.fits)
        self._updates.append(fits_broadcast)
        self.fits = replace(self.fits, pending=())

        @arrow_udf("binary")
        def add_pending(
            labels: pa.Array, bins: pa.Array, margins: pa.Array
        ) -> pa.Array:
            return pa.array(
                [
                    _compute_all_margins(fits_broadcast.value, *block)
                    for block in zip(labels, bins, margins)
                ],
                pa.binary(),
            )

        updated_df = self._cached[-1].withColumn(
            "margins", add_pending("y", "bins", "margins")
        )
        if len(self._updates) == UPDATES_PER_CHECKPOINT:
            margins_df = self._store(updated_df.select("number", "margins"))
            self._forget_margins()
            self._margins, updated_df = margins_df, self._bins.join(
                margins_df, "number"
            )
        # Keep the latest cache, since the next pass populates the new one from it.
        for stale_df in self._cached[:-1]:
            stale_df.unpersist()
        self._cached = [*self._cached[-1:], updated_df.persist()]

    def _store(self, df: DataFrame) -> DataFrame:
        return checkpoint(
            df.repartitionById(self.n_tasks, "number").sortWithinPartitions("number")
        )

    def _forget_margins(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        while self._updates:
            self._updates.pop().destroy()
        if self._margins is not None:
            release(self._margins)


def _compute_all_margins(
    fits: FitSpecs, labels: pa.Scalar, bins: pa.Scalar, stored: pa.Scalar
) -> bytes:
    row_bins = _values(bins, np.uint8).reshape(labels.as_buffer().size, -1)
    slices = row_slices(len(fits.layers), len(row_bins), ASSIGNMENTS_PER_BATCH)
    return b"".join(
        fits.margins(row_bins, stored, fit_slice).tobytes() for fit_slice in slices
    )


def _values(scalar: pa.Scalar, dtype: type) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), dtype)


def _with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in an isolated session so that ``settings`` do not affect concurrent jobs."""
    session = df.sparkSession.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    # PySpark binds RDD.toDF to the most recently constructed SparkSession, so rebind it to the caller's session.
    SparkSession(session.sparkContext, df.sparkSession._jsparkSession)
    for key, value in settings.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)

"""Tests for the peak memory usage of Python workers on large tables."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.by_hand import make_cases_df
from tests.support import peak_memory_bytes
from wardrisk.models import linear
from wardrisk.models.base import NO_FOLD
from wardrisk.models.boosting_rows import BoostingRows, FitSpecs
from wardrisk.models.svm import KernelSVM, LandmarkKernel
from wardrisk.models.trees import Binning
from wardrisk.operators import blocks
from wardrisk.operators.blocks import Blocks
from wardrisk.preprocessing.multiple_imputation import MultipleImputer


def test_block_and_arrow_batch_sizes_are_bounded_for_large_table(spark):
    features = [f"f{number}" for number in range(44)]
    df = spark.range(400_000).selectExpr("id", *(f"id AS {name}" for name in features))
    with Blocks.of(df, "id", features) as packed:
        block_sizes = packed.to_frame(
            lambda block: [{"n": [len(block["x"])]}], "n bigint"
        ).collect()
        batch_sizes = packed.df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        assert (
            sum(row.n for row in block_sizes) == 400_000 and max(block_sizes).n < 9_000
        )
        assert max(batch_sizes.collect()).n < 8 << 20


def test_arrow_batch_size_is_bounded_in_boosting_passes(spark):
    df = spark.range(20).selectExpr("id", "id % 2 AS y", "0 AS fold")
    fit_specs = FitSpecs(np.array([0]), np.array([NO_FOLD]), np.zeros(1))
    with Blocks.of(df, "id", ["id"], y="y", fold="fold") as packed:
        with BoostingRows(packed, [Binning([np.zeros(1)])], fit_specs) as rows:
            wide_df = rows.spark.range(40, numPartitions=1).selectExpr(
                "binary(repeat(string(id), 500000)) AS bins"
            )
            batch_sizes = wide_df.mapInArrow(
                lambda batches: (
                    pa.record_batch({"n": [batch.nbytes]}) for batch in batches
                ),
                "n long",
            )
            assert max(batch_sizes.collect()).n < 8 << 20


def test_multiple_imputation_shares_observed_values_across_copies(spark, monkeypatch):
    x = np.random.default_rng(0).normal(size=(400, 20))
    x[::4, :2] = np.nan
    original_update, sizes = Blocks.update, []

    def update_spy(packed, update_fn):
        original_update(packed, update_fn)
        sizes.append(
            packed.total(
                lambda block: {"bytes": sum(array.nbytes for array in block.values())}
            )["bytes"]
        )

    monkeypatch.setattr(Blocks, "update", update_spy)
    MultipleImputer(copies=5, sweeps=1).fit(make_cases_df(spark, x, x[:, 2] > 0))
    assert max(sizes) < 2 * x.nbytes


def test_kernel_models_avoid_extra_copies_of_wide_block():
    x = np.random.default_rng(0).normal(size=(8_192, 4))
    row_ids = np.arange(8_192)
    kernel = LandmarkKernel(x[:256], gamma=0.25)
    block = {"x": kernel(x), "y": row_ids % 2, "fold": row_ids % 5}
    block_bytes = block["x"].nbytes
    serialized = blocks._serialize_block(0, block)
    folds = np.array([0, NO_FOLD])
    trial_weights = np.zeros((2, 257))

    assert peak_memory_bytes(lambda: kernel(x)) < 1.2 * block_bytes
    assert (
        peak_memory_bytes(lambda: list(blocks._deserialize_blocks([serialized])))
        < 1.2 * block_bytes
    )
    assert (
        peak_memory_bytes(
            lambda: linear._loss_sums(block, linear.LOG_LOSS, folds, trial_weights)
        )
        < 2 * block_bytes
    )


def test_embedding_checkpoint_size_is_bounded_per_task(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "WIDENED_BYTES_PER_TASK", 100 * 16 * 4)
    original_update, task_counts = Blocks.update, []
    monkeypatch.setattr(
        Blocks,
        "update",
        lambda self, update_fn: task_counts.append(self.n_tasks)
        or original_update(self, update_fn),
    )
    x = np.random.default_rng(0).normal(size=(400, 4))
    KernelSVM(n_landmarks=16).fit(make_cases_df(spark, x[:, :3], x.sum(axis=1) > 0))
    assert task_counts == [4]


def test_worker_merges_partial_aggregates_in_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 20)
    monkeypatch.setattr(blocks, "MAX_BLOCKS_PER_TASK", 1)

    class TracemallocStarter:
        """Starts tracemalloc when unpickled on a worker."""

        def __reduce__(self):
            return tracemalloc.start, ()

    def add_peak_memory(total, starter=TracemallocStarter()):
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return total | {"peak": peak}

    def summarize(block):
        return {"sums": np.full(1 << 19, block["x"].sum())}

    with Blocks.of(spark.range(600), "id", ["id"]) as packed:
        total = packed.total(summarize, n_bytes=4 << 20, conclude=add_peak_memory)
    assert packed.n_tasks == 30 and (total["sums"] == 179_700).all()
    assert 0 < total["peak"] < 80 << 20

"""Read and write a corpus's token ids as packed binary files for a training data loader."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, spark_partition_id

from wardrisk.llm import pfor, ragged
from wardrisk.llm.frames import document_key
from wardrisk.llm.texts import TextBatch, to_list_array
from wardrisk.llm.tokenizing import encoder_for
from wardrisk.sources.folders import Location
from wardrisk.workspace import ship_package

SEGMENT_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
SHARD_SCHEMA = "shard int, shard_start long, shard_ids long"

# Segments are few, large and already compressed, so Parquet is only a container. Row groups must fit in task memory.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#packed": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenFiles:
    """A directory that stores the token ids of all documents as one stream, sorted by ``doc_id``.

    ``segments`` has one file per shard of the stream. Each row is a ``pfor``-encoded segment of whole documents, with
    their ids and lengths and the segment's offset in the shard. ``shards`` is written last and records each shard's
    start offset. Both are committed by Spark's writer, so a lost executor leaves no partial or duplicate files.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        percentile: float = 90,
    ) -> TokenFiles:
        """Tokenize each text in full, append ``end_id``, and write the packed token ids to the new directory ``path``.

        A null or empty text yields only ``end_id``. Every row is written: duplicate rows are adjacent, and rows with a
        null id come first. Empty input yields an empty stream. The write fails if the files already exist.
        The texts are shuffled once, for the sort. Only the tokenizer definition is broadcast.
        """
        if not 0 <= end_id < 1 << 32:
            raise ValueError("the end id must fit an unsigned 32-bit integer")
        spark = docs.sparkSession
        ship_package(spark)
        tokenizer_bc = spark.sparkContext.broadcast(
            Location(spark, tokenizer_file).read_text()
        )

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Spark already runs one task on each core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = encoder_for(tokenizer_bc.value)
            shard = TaskContext.get().partitionId()
            offset = 0
            for batch in batches:
                for row_offset, texts in TextBatch.of(batch["text"]).portions():
                    ids, bounds = encoder.encode(texts)
                    ids = np.insert(ids, bounds[1:], end_id)
                    segment_bounds = np.array([0, len(texts)])
                    segment = {
                        "shard": pa.array([shard], pa.int32()),
                        "offset": [offset],
                        "n_ids": [len(ids)],
                        "doc_ids": to_list_array(
                            batch["doc_id"].slice(row_offset, len(texts)),
                            segment_bounds,
                        ),
                        "lengths": to_list_array(np.diff(bounds) + 1, segment_bounds),
                        "packed": [pfor.encode(ids, percentile)],
                    }
                    yield pa.record_batch(segment)
                    offset += len(ids)

        # Duplicate rows can be in any order, so use the source partition as a tiebreaker to let ranges split them.
        files = cls(spark, path)
        sort_keys = ("doc_id", "version", "origin")
        keyed_docs = docs.select(document_key().alias("document"), "text").select(
            "document.*", "text"
        )
        keyed_docs = keyed_docs.withColumn("origin", spark_partition_id())
        sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_docs.mapInArrow(encode_segments, SEGMENT_SCHEMA).write.options(
            **PARQUET_WRITE_OPTIONS
        ).parquet(f"{path}/segments")

        shard_sizes = (
            files._read("segments", SEGMENT_SCHEMA)
            .groupBy("shard")
            .agg(F.sum("n_ids").alias("shard_ids"))
        )
        shard_start = F.sum("shard_ids").over(Window.orderBy("shard")) - col(
            "shard_ids"
        )
        shard_sizes.select(
            "shard", shard_start.alias("shard_start"), "shard_ids"
        ).write.parquet(f"{path}/shards")
        return files

    def segments(self) -> DataFrame:
        """Return the stored segments, each with its ``start`` offset in the full stream."""
        return self._placed().select("start", "n_ids", "doc_ids", "lengths", "packed")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and token ``ids``."""
        return self.summarize("ids", "array<long>", lambda ids: ids.astype(np.int64))

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping segment.

        A data loader can use this to resume or to read its own slice. Only shards in the range are read, and each
        segment's index locates the blocks to decode. The range is clipped to the bounds of the stream.
        """
        ship_package(self.spark)

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment_start, packed in zip(
                    batch["start"].to_pylist(), batch["packed"]
                ):
                    ids = pfor.decode(
                        packed.as_py(),
                        max(start - segment_start, 0),
                        stop - segment_start,
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "start": [max(start, segment_start)],
                            "ids": to_list_array(ids, np.array([0, len(ids)])),
                        }
                    )

        def overlaps(start_col: str, length_col: str) -> Column:
            return greatest(start_col, lit(start)) < least(
                col(start_col) + col(length_col), lit(stop)
            )

        shards = self._read("shards", SHARD_SCHEMA).where(
            overlaps("shard_start", "shard_ids")
        )
        shard_filter = col("shard").between(
            *shards.agg(F.min("shard"), F.max("shard")).first()
        )
        overlapping = self._placed().where(shard_filter & overlaps("start", "n_ids"))
        return overlapping.select("start", "packed").mapInArrow(
            decode_range, "start long, ids array<long>"
        )

    def summarize(
        self, name: str, data_type: str, summary_fn: Callable[[np.ndarray], object]
    ) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with ``summary_fn`` applied to each document's uint32 token ids."""
        ship_package(self.spark)

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, packed in zip(*batch.columns):
                    bounds = ragged.lengths_to_bounds(lengths.values.to_numpy())
                    summaries = [
                        summary_fn(ids)
                        for ids in np.split(pfor.decode(packed.as_py()), bounds[1:-1])
                    ]
                    columns = [
                        doc_ids.values,
                        start.as_py() + bounds[:-1],
                        lengths.values,
                        summaries,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", name]
                    )

        schema = f"doc_id long, start long, n_tokens long, {name} {data_type}"
        return self.segments().drop("n_ids").mapInArrow(summarize_batches, schema)

    def _placed(self) -> DataFrame:
        joined = self._read("segments", SEGMENT_SCHEMA).join(
            self._read("shards", SHARD_SCHEMA), "shard"
        )
        return joined.withColumn("start", expr("shard_start + offset"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

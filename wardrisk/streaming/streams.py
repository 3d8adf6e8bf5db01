"""Structured Streaming jobs.

Each job accepts a streaming DataFrame from any source and stores its checkpoint and tables in one directory. No job
sets a watermark, because late clinical results must never be dropped. A micro-batch may be replayed after a restart,
so output is written with either Spark's transactional file sink or an idempotent merge.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnan,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardrisk.functions.sql_text import quoted
from wardrisk.functions.times import shift_time
from wardrisk.operators.all_stays import find_any_onsets
from wardrisk.operators.joins import (
    estimated_bytes,
    hint_hash_join,
    prepare_for_skew_join,
)
from wardrisk.operators.measurements import (
    finalize_aggregates,
    partial_aggregates,
    filter_relevant_events,
)
from wardrisk.operators.metrics import add_ratios, confusion_counts
from wardrisk.operators.outcome import ANCHOR_COLUMNS, valid_readings
from wardrisk.operators.temporal import (
    Aggregate,
    window_join,
    time_bucket,
    overlapping_time_buckets,
)
from wardrisk.session import apply_defaults
from wardrisk.sources.events import EVENT_TABLES, LATE_AFTER_HOURS
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import HOSPITAL_SCHEMAS
from wardrisk.sources.stored import KeyedTable
from wardrisk.studies.definition import Measurement, OutcomeRule, TimeWindow
from wardrisk.workspace import ScratchScope, materialize


class StreamJob(ABC):
    """Base class for streaming jobs that resume from a checkpoint. Nothing runs until ``start`` is called."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input stream and configure the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, rows: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the given trigger, such as ``processingTime='1 minute'``.

        The default is ``availableNow``, which stops once all available data has been processed.
        """
        apply_defaults(rows.sparkSession)
        writer = self.writer(rows).option("checkpointLocation", self.checkpoint.path)
        return writer.trigger(**(trigger or {"availableNow": True})).start()


class LabIngest(StreamJob):
    """Deduplicates lab events and writes them to the ``destination=accepted`` or ``destination=quarantine`` partition.

    Deduplication state never expires and is stored in RocksDB unless the session configures another state store.
    Each Arrow batch is also deduplicated before the shuffle, so a producer resending one event cannot cause skew.
    """

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(np.unique(batch["labevent_id"], return_index=True)[1])

        status = (
            when(col("itemid").isNull(), "no_item")
            .when(col("charttime").isNull(), "no_time")
            .when(col("valuenum").isNull() | isnan("valuenum"), "no_value")
            .otherwise("accepted")
        )
        destination = when(status == "accepted", "accepted").otherwise("quarantine")
        deduplicated = rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(
            ["labevent_id"]
        )
        routed = deduplicated.withColumns(
            {"status": status, "destination": destination}
        )
        return (
            routed.writeStream.format("parquet")
            .partitionBy("destination")
            .option("path", self._events.path)
        )

    def read(self) -> DataFrame:
        schema = (
            StructType(list(HOSPITAL_SCHEMAS["labevents"]))
            .add("status", "string")
            .add("destination", "string")
        )
        return self.folder.spark.read.schema(schema).parquet(self._events.path)

    def summary(self) -> DataFrame:
        """Return the event count, late event count and latest chart time per item and status."""
        is_late = col("storetime") > shift_time(col("charttime"), LATE_AFTER_HOURS)
        counts = [count("*").alias("n_events"), count_if(is_late).alias("n_late")]
        return (
            self.read()
            .groupBy("itemid", "status")
            .agg(*counts, F.max("charttime").alias("last_charttime"))
        )

    @property
    def _events(self) -> Location:
        return self.folder / "events"


class InjuryAlerts(StreamJob):
    """Upserts one alert per stay that meets the outcome rule, updating it as late results arrive.

    A late-arriving low reading can make previously processed readings trigger the rule, so the marker's history is
    retained, with no per-stay copies. It is stored in a time-partitioned table rather than in streaming state, where
    a high-volume patient's readings would have to fit in one task. Each micro-batch appends its readings and
    re-evaluates the affected stays, scanning only the partitions that overlap their windows. Duplicate readings do
    not affect the result.
    """

    # Time buckets ("period") per partition ("era") of the readings table. Each bucket spans the rule's whole window.
    PERIODS_PER_ERA = 8

    def __init__(self, folder: Location, stays: DataFrame, rule: OutcomeRule) -> None:
        super().__init__(folder)
        self.stays = stays
        self.rule = rule
        self._readings = folder / "readings"
        self._alerts = KeyedTable(folder / "alerts", ["stay_id"])

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return valid_readings(rows, self.rule.items).writeStream.foreachBatch(
            self._add_batch
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _add_batch(self, readings: DataFrame, batch_id: int) -> None:
        window = self.rule.whole_window
        partition_col = floor(col("period") / self.PERIODS_PER_ERA)
        join_keys = ["subject_id", "period"]

        def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
            return left.join(
                prepare_for_skew_join(
                    right.select(*join_keys).distinct(), "subject_id"
                ),
                join_keys,
                "left_semi",
            )

        def explode_buckets(stays: DataFrame) -> DataFrame:
            return stays.withColumn(
                "period", explode(overlapping_time_buckets(col("intime"), window))
            )

        with ScratchScope():
            bucketed = readings.distinct().withColumn(
                "period", time_bucket(col("charttime"), window)
            )
            new_readings = materialize(bucketed.withColumn("era", partition_col))
            new_readings.hint("rebalance", "era").write.mode("append").partitionBy(
                "era"
            ).parquet(self._readings.path)

            stays = explode_buckets(self.stays.select(*ANCHOR_COLUMNS))
            affected_stays = materialize(
                semi_join(stays, new_readings).select(*ANCHOR_COLUMNS).distinct()
            )
            partitions = [
                row[0]
                for row in explode_buckets(affected_stays)
                .select(partition_col)
                .distinct()
                .collect()
            ]
            # Read the required partitions by path, so file listing does not grow with the size of the table.
            paths = [
                folder.path
                for value in partitions
                if (folder := self._readings / f"era={value}").exists()
            ]
            history = new_readings.sparkSession.read.schema(bucketed.schema).parquet(
                *paths
            )
            labs = semi_join(history, explode_buckets(affected_stays)).withColumn(
                "itemid", lit(self.rule.items[0])
            )
            self._alerts.merge(find_any_onsets(affected_stays, labs, self.rule))


class RunningMeasurements(StreamJob):
    """Incrementally updates each stay's measurements using a fixed number of partial aggregates per stay.

    The aggregates are stored in the output table rather than in streaming state, because stateful queries run without
    adaptive query execution and could not split a skewed join. Each row records the last batch ID applied to it, so
    replaying a micro-batch is idempotent.
    """

    def __init__(
        self,
        folder: Location,
        stays: DataFrame,
        measurements: Sequence[Measurement],
        window: TimeWindow,
    ) -> None:
        super().__init__(folder)
        (self.source,) = {
            EVENT_TABLES[measurement.source] for measurement in measurements
        }
        self.stays = stays
        self.measurements = measurements
        self.window = window
        self._table = KeyedTable(folder / "table", ["stay_id"])

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        events = filter_relevant_events(
            self.source.in_common_form(rows), self.measurements
        )
        return events.writeStream.foreachBatch(self._add_batch)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "stay_id", "n_values", *(quoted(m.name) for m in self.measurements)
        )

    def _add_batch(self, events: DataFrame, batch_id: int) -> None:
        aggs = {"n_values": Aggregate("sum", lit(1))} | partial_aggregates(
            self.measurements
        )
        by_stay = self._join_stays(events).groupBy("stay_id")
        partials = by_stay.agg(
            *(agg.of(agg.value).alias(name) for name, agg in aggs.items())
        )
        if self._table.exists():
            existing = self._table.read().select(
                "stay_id", "last_batch", struct(*aggs).alias("stored")
            )
            updates = partials.join(existing, "stay_id", "left").where(
                coalesce("last_batch", lit(-1)) < batch_id
            )
            merged_cols = (
                agg.of_both(col(name), col("stored")[name]).alias(name)
                for name, agg in aggs.items()
            )
            partials = updates.select("stay_id", *merged_cols)
        last_batch = lit(batch_id).cast("bigint").alias("last_batch")
        self._table.merge(
            partials.select("*", *finalize_aggregates(self.measurements), last_batch)
        )

    def _join_stays(self, events: DataFrame) -> DataFrame:
        """Join the micro-batch's events to the stays whose windows contain them.

        Readings taken together differ only in value and item. Keeping those columns adjacent lets shuffle compression
        remove the repeated remainder of each row. A partition of a given size then holds more rows, so a batch larger
        than the stays table uses a hash join to avoid sorting. Smaller batches get no hint, so Spark may broadcast
        them.
        """
        events = events.select(self.source.owner, "charttime", "value", "itemid")
        stays = self.stays.select(*sorted({"stay_id", self.source.owner}), "intime")
        if estimated_bytes(stays) < estimated_bytes(events):
            stays = hint_hash_join(stays)
        return window_join(stays, events, self.source.owner, self.window)


class MonthlyModelMetrics(StreamJob):
    """Maintains confusion matrix counts and derived ratios per model and calendar month of scoring."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._table = KeyedTable(folder / "table", ["model", "month_start"])

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        month = trunc(col("scored_at").cast("date"), "month").alias("month_start")
        by_month = rows.where(col("scored_at").isNotNull()).groupBy("model", month)
        metrics = add_ratios(
            by_month.agg(count("*").alias("n_scored"), *confusion_counts())
        )
        return metrics.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class RiskScoring(StreamJob):
    """Scores each incoming case and appends the result.

    The model must support row-wise scoring. All models do except k-nearest neighbours and very large forests.
    """

    def __init__(self, folder: Location, model: Transformer) -> None:
        super().__init__(folder)
        self.model = model

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        scores = self.model.transform(rows).select(
            "stay_id", "probability", "prediction"
        )
        return scores.writeStream.format("parquet").option(
            "path", (self.folder / "scores").path
        )

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(
            "stay_id bigint, probability double, prediction int"
        )
        return reader.parquet((self.folder / "scores").path)

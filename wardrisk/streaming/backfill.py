"""Backfill streaming jobs before they go live by replaying historical data in micro-batches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardrisk.plans.risk import train_model
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import StoredModel
from wardrisk.sources.tables import DataFolder, conform_to_schema
from wardrisk.streaming.streams import (
    InjuryAlerts,
    LabIngest,
    MonthlyModelMetrics,
    RiskScoring,
    RunningMeasurements,
    StreamJob,
)
from wardrisk.studies.pancreatitis import KIDNEY_INJURY, STUDY, VITALS
from wardrisk.workspace import output_folder

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000


def read_parquet_stream(
    folder: Location, schema: StructType, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory with the given schema, replacing NaN with null."""
    df = (
        folder.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )
    return conform_to_schema(df, schema, folder.path)


def backfill(
    job: StreamJob, tables: DataFolder, name: str, unused: Sequence[str] = ()
) -> None:
    """Run a streaming job over a table until it catches up. Reruns on the same job directory process only new files.

    Tables are normally streamed in place. A file cannot be split across micro-batches, so a table that starts with
    fewer than ``MIN_BATCHES`` files first goes through a staging stream that splits each new file into smaller ones.
    In both cases, ``unused`` columns are dropped and Spark's checkpoint tracks which source files have been read.
    """
    staging_checkpoint = job.folder / "relay"
    staging_dir = job.folder / "feed"
    df = tables[name].drop(*unused)
    if (
        staging_checkpoint.exists()
        or not job.checkpoint.exists()
        and len(df.inputFiles()) < MIN_BATCHES
    ):
        options = {
            "checkpointLocation": staging_checkpoint.path,
            "maxRecordsPerFile": ceil(df.count() / MIN_BATCHES),
        }
        staging_writer = (
            tables.stream(name, MAX_FILES_PER_BATCH)
            .drop(*unused)
            .writeStream.trigger(availableNow=True)
        )
        staging_writer.start(staging_dir.path, "parquet", **options).awaitTermination()
        staged_df = tables.spark.read.schema(df.schema).parquet(staging_dir.path)
        stream_df = read_parquet_stream(
            staging_dir, df.schema, _files_per_batch(staged_df)
        )
    else:
        stream_df = tables.stream(name, _files_per_batch(df)).drop(*unused)
    job.start(stream_df).awaitTermination()


def stream_lab_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest lab events exactly once, quarantine invalid rows, and return a summary of the output."""
    job = LabIngest(output_folder(spark, output_dir) / "lab_ingest")
    backfill(job, DataFolder(spark, data_dir), "labevents")
    return job.summary()


def stream_injury_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one kidney injury alert per affected stay from streaming lab results, including late arrivals."""
    tables = DataFolder(spark, data_dir)
    job = InjuryAlerts(
        output_folder(spark, output_dir) / "injury_alerts",
        tables["icustays"],
        KIDNEY_INJURY,
    )
    backfill(job, tables, "labevents", unused=["storetime", "comments"])
    return job.read().selectExpr(
        "stay_id", "subject_id", "onset_time", "baseline_scr", "peak AS peak_scr"
    )


def stream_first_day_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each stay's first-day mean vital signs from streaming chart events."""
    tables = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, output_dir) / "first_day_vitals"
    job = RunningMeasurements(job_dir, tables["icustays"], VITALS, STUDY.feature_window)
    backfill(job, tables, "chartevents", unused=["storetime"])
    return job.read()


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the logistic model if none exists, then use it to score the stream of holdout cases."""
    tables = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, output_dir) / "risk_scoring"
    stored_model = StoredModel(job_dir / "model")
    if not stored_model.exists():
        stored_model.write(train_model(tables["model_cases"], "logistic"))
    job = RiskScoring(job_dir, stored_model.read())
    backfill(job, tables, "holdout_cases")
    return job.read()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly metrics for deployed models from streaming risk scores."""
    job = MonthlyModelMetrics(output_folder(spark, output_dir) / "model_metrics")
    backfill(job, DataFolder(spark, data_dir), "risk_scores")
    return job.read().drop("accuracy", "ppv", "npv")


def _files_per_batch(df: DataFrame) -> int:
    return min(max(len(df.inputFiles()) // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)

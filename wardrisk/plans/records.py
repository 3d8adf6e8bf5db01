"""Jobs that audit, profile and export the hospital's raw source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from wardrisk.concurrency import run_concurrently
from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.measurements import join_stay_events
from wardrisk.operators.reshape import union_results
from wardrisk.operators.source_audit import audit_tables, profile_items
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.sources.exports import ParquetExport
from wardrisk.sources.schemas import HOSPITAL_SCHEMAS
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.pancreatitis import STUDY
from wardrisk.workspace import output_folder


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven typed source tables as temp views, and count their duplicate, orphaned and incomplete rows."""
    tables = DataFolder(spark, data_dir)
    for name in HOSPITAL_SCHEMAS:
        tables[name].createOrReplaceTempView(name)
    return audit_tables(tables)


def approx_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measured item's range, percentiles and coverage, to detect unit errors and outliers."""
    return profile_items(DataFolder(spark, data_dir))


def export_cohort_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cohort events within the study windows to Parquet, one directory per source, and return a manifest."""
    tables = DataFolder(spark, data_dir)
    export_dir = output_folder(spark, output_dir) / "cohort_events"
    stays = select_index_stays(tables, STUDY)

    def export_source(source: str) -> DataFrame:
        window = STUDY.feature_window
        if source == "labevents":
            window = window.spanning(STUDY.outcome.whole_window)
        events = join_stay_events(stays, tables, source, window).select(
            "stay_id", "itemid", "charttime", "value"
        )
        return ParquetExport(export_dir / source).write(events)

    exports_by_source = dict(
        zip(EVENT_TABLES, run_concurrently(spark, export_source, EVENT_TABLES))
    )
    return (
        union_results(exports_by_source, "source")
        .groupBy("stay_id", "source")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            count_distinct("itemid").alias("n_items"),
            F.min("charttime").alias("first_time"),
            F.max("charttime").alias("last_time"),
        )
    )

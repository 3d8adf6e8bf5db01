"""Jobs that ingest and export the CSV feature extracts shared with partner hospitals."""

from pyspark.sql import DataFrame, SparkSession

from wardrisk.operators.refresh import add_lineage_columns, merge_deliveries
from wardrisk.sources.deliveries import Delivery, infer_column_types, validate_lines
from wardrisk.sources.exports import CsvExport
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import FEATURE_SCHEMA
from wardrisk.sources.stored import KeyedTable, StoredTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import ID_COLUMNS
from wardrisk.studies.pancreatitis import LABEL
from wardrisk.workspace import output_folder


def ingest_deliveries(tables: DataFolder, output: Location) -> Delivery:
    """Validate incoming CSV lines and quarantine the invalid ones with their rejection reasons."""
    delivery = validate_lines(
        tables["extract_lines"], FEATURE_SCHEMA, ID_COLUMNS, LABEL
    )
    return Delivery(
        delivery.accepted,
        StoredTable(output / "quarantined_lines").write(delivery.rejected),
    )


def read_extract_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid incoming CSV lines to a typed table and quarantine the rest."""
    output = output_folder(spark, output_dir)
    accepted = ingest_deliveries(DataFolder(spark, data_dir), output).accepted
    return StoredTable(output / "accepted_rows").write(accepted.drop("received_at"))


def reject_extract_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the partner CSV lines that failed validation, with their rejection reasons."""
    return ingest_deliveries(
        DataFolder(spark, data_dir), output_folder(spark, output_dir)
    ).rejected


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each incoming file's column types from all its values, to detect numeric columns that contain text."""
    return infer_column_types(
        DataFolder(spark, data_dir)["extract_lines"], FEATURE_SCHEMA
    )


def export_feature_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature extract as CSV sorted by patient, and return the data read back from the files."""
    export = CsvExport(output_folder(spark, output_dir) / "extract_csv")
    return export.write_sorted(
        DataFolder(spark, data_dir)["feature_extract"], "subject_id"
    )


def upsert_extract_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered row per stay into the stored extract, initialised from ``feature_extract``."""
    tables = DataFolder(spark, data_dir)
    output = output_folder(spark, output_dir)
    extract = KeyedTable(output / "merged_extract", ["stay_id"])
    if not extract.exists():
        extract.write(add_lineage_columns(tables["feature_extract"]))
    merge_deliveries(extract, ingest_deliveries(tables, output).accepted)
    return extract.read().drop("received_at")

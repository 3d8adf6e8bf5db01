"""Test stored tables, CSV and Parquet exports, and schema enforcement."""

import csv
import math
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.hospital import HospitalDataBuilder
from tests.spoiled_tables import EDGE_CASE_STRINGS
from tests.support import LARGE_DATA_CONF, collect_by_key, sql_settings
from wardrisk.plans.records import load_source_tables
from wardrisk.sources.exports import CsvExport, ParquetExport
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import HOSPITAL_SCHEMAS
from wardrisk.sources.stored import KeyedTable, StoredTable
from wardrisk.sources.tables import SchemaError, conform_to_schema, create_small_table


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "table"))


def make_key_value_df(spark, values: dict):
    return create_small_table(spark, values.items(), "key int, value string")


def with_failing_column(df):
    return df.withColumn("value", raise_error("stopped").cast("string"))


def test_write_overwrites_table_atomically(spark, folder):
    table = StoredTable(folder)
    table.write(make_key_value_df(spark, {1: "first"}))
    with pytest.raises(Exception, match="stopped"):
        table.write(with_failing_column(spark.range(3)))
    assert collect_by_key(table.read(), "key", "value") == {1: "first"}

    table.write(make_key_value_df(spark, {2: "second"}))
    assert collect_by_key(StoredTable(folder).read(), "key", "value") == {2: "second"}
    assert table.obsolete_versions()[0].endswith("v000000001")
    assert table.current().folder.path not in table.obsolete_versions()


def test_drop_table(spark, folder):
    table = StoredTable(folder)
    assert not table.drop()
    table.write(make_key_value_df(spark, {1: "first"}))
    assert table.drop() and not table.exists() and not table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_cleanup_retains_latest_two_versions_and_versions_from_other_applications(
    spark, folder
):
    (folder / "v000000001" / "from an earlier run").create()
    for key in range(5):
        StoredTable(folder).write(make_key_value_df(spark, {key: "value"}))
    assert folder.names() == ["v000000001", "v000000005", "v000000006"]


@pytest.mark.parametrize("kind", [CsvExport, ParquetExport])
def test_export_overwrite_is_visible_to_external_readers_and_preserves_unrelated_files(
    spark, folder, kind
):
    def read_ids_directly() -> list[int]:
        options = {
            "header": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*.{kind.extension}",
        }
        return sorted(
            int(row.id)
            for row in spark.read.load(folder.path, kind.extension, **options).collect()
        )

    (folder / "notes.txt").create(b"keep me")
    kind(folder).write(spark.range(100, numPartitions=4))
    kind(folder).write(kind(folder).read().where("id < 7").coalesce(1))
    assert read_ids_directly() == list(range(7))
    with pytest.raises(Exception, match="stopped"):
        kind(folder).write(with_failing_column(spark.range(3)))
    assert read_ids_directly() == list(range(7)) and kind(folder).read().count() == 7
    kind(folder).write(spark.range(9, numPartitions=6))
    assert read_ids_directly() == list(range(9))
    assert (folder / "notes.txt").read_text() == "keep me" and not list(
        Path(folder.path).glob("*/")
    )


@pytest.mark.parametrize(
    ("kind", "next_call"), [(CsvExport, "read"), (ParquetExport, "write")]
)
def test_export_interrupted_at_any_rename_recovers_on_next_call(
    spark, tmp_path, kind, next_call
):
    def read_ids_directly(export) -> list[int]:
        options = {
            "header": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*.{kind.extension}",
        }
        return sorted(
            int(row.id)
            for row in spark.read.load(
                export.folder.path, kind.extension, **options
            ).collect()
        )

    # The write makes five renames: the commit, two new data files, one to empty the leftover file, and the manifest.
    for allowed_renames in range(5):
        export, rename_counter = (
            kind(Location(spark, str(tmp_path / str(allowed_renames)))),
            count(),
        )

        def move_or_fail(source, target, original_move_to=Location.move_to):
            if next(rename_counter) >= allowed_renames:
                # Some file systems delete the target before renaming, so simulate a failure right after the delete.
                Path(target.path).unlink(missing_ok=True)
                raise InterruptedError
            original_move_to(source, target)

        export.write(spark.range(30, numPartitions=3))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "move_to", move_or_fail)
            export.write(spark.range(100, 120, numPartitions=2))
        if next_call == "write":
            with pytest.raises(Exception, match="stopped"):
                kind(export.folder).write(with_failing_column(spark.range(1)))
        else:
            kind(export.folder).read()
        expected = list(range(100, 120) if allowed_renames else range(30))
        assert (
            read_ids_directly(export)
            == sorted(row.id for row in export.read().collect())
            == expected
        )


def test_read_raises_when_first_export_failed_before_commit(spark, folder):
    with pytest.raises(Exception, match="stopped"):
        CsvExport(folder).write(with_failing_column(spark.range(1)))
    with pytest.raises(FileNotFoundError):
        CsvExport(folder).read()


def test_export_does_not_overwrite_unmanaged_file(spark, folder):
    (folder / "rows-000000.csv").create(b"keep me")
    with pytest.raises(FileExistsError):
        CsvExport(folder).write(spark.range(3))
    assert (folder / "rows-000000.csv").read_text() == "keep me"


def test_merge_applies_upserts_and_deletes_across_compactions(spark, folder):
    table, expected = KeyedTable(folder, ["key"], max_change_sets=3), {}
    batches = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None, 4: "d"}, [1]),
        ({1: "back"}, [4, 9]),
        ({}, [3]),
        ({3: "e"}, []),
    ]
    for upserts, deletes in batches:
        for _ in range(2):
            table.merge(
                make_key_value_df(spark, upserts),
                make_key_value_df(spark, dict.fromkeys(deletes)),
            )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert collect_by_key(table.read(), "key", "value") == expected
    assert table.obsolete_versions()

    with pytest.raises(Exception, match="stopped"):
        table.merge(with_failing_column(spark.range(3).selectExpr("int(id) AS key")))
    assert collect_by_key(table.read(), "key", "value") == expected


def test_csv_round_trips_strings_and_doubles(spark, folder):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        '"',
        '""',
        "\r",
        "\n",
        "#comment",
        "tab\t",
        "nul\0byte",
        "﻿mark",
        "x" * 50_000,
    ]
    numbers = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, 2e23, math.nan, None]
    rows = [(key, text, numbers[key % len(numbers)]) for key, text in enumerate(texts)]
    round_trip_df = CsvExport(folder).write(
        create_small_table(spark, rows, "key int, text string, number double")
    )
    assert collect_by_key(round_trip_df, "key", "text", "number") == {
        key: (text or None, None if number is math.nan else number)
        for key, text, number in rows
    }


def test_sorted_csv_is_globally_ordered_and_readable_by_standard_parser(spark, folder):
    export = CsvExport(folder)
    shuffled_df = (
        spark.range(500)
        .orderBy(F.hash("id"))
        .withColumn("text", lit('say "hi",\nthen\rgo'))
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        export.write_sorted(shuffled_df, "id")
        assert export.write_sorted(shuffled_df, "id").count() == 500

    files = sorted(Path(folder.path).glob("*.csv"))
    rows = []
    for path in files:
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert len(files) > 1
    assert rows == [
        {"id": str(row_id), "text": 'say "hi",\nthen\rgo'} for row_id in range(500)
    ]


def test_conform_to_schema_upcasts_types_and_reports_missing_or_incompatible_columns(
    spark,
):
    schema = HOSPITAL_SCHEMAS["diagnoses_icd"]
    source_df = spark.sql(
        "SELECT 1 SUBJECT_ID, 2S hadm_id, 3Y seq_num, '042' icd_code, 9 icd_version, 0 x"
    )
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert (
        conform_to_schema(source_df, schema, "diagnoses_icd").dtypes == expected_dtypes
    )
    with pytest.raises(SchemaError, match="diagnoses_icd lacks the column seq_num"):
        conform_to_schema(source_df.drop("seq_num"), schema, "diagnoses_icd")
    with pytest.raises(SchemaError, match="icd_code of table diagnoses_icd is int"):
        conform_to_schema(
            source_df.withColumn("icd_code", lit(42)), schema, "diagnoses_icd"
        )


def test_load_source_tables_registers_views_and_converts_nan_to_null(spark, tmp_path):
    builder = HospitalDataBuilder()
    builder.outputs(7, (math.nan, 1), (None, 1))
    audit_df = load_source_tables(spark, builder.write(tmp_path))
    counts = collect_by_key(
        audit_df, "table_name", "n_rows", "n_repeats", "n_unmatched", "n_incomplete"
    )
    assert counts["outputevents"] == (2, 1, 2, 2) and counts["patients"] == (0, 0, 0, 0)
    assert spark.sql("SELECT count(value) FROM outputevents").first()[0] == 0

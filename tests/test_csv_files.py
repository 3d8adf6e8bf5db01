"""Tests that jobs handle CSV input the same way as Parquet."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, run_sql, sql_settings
from wardrisk.plans import exchange, exchange_sql, study, study_sql
from wardrisk.sources.csv_files import LINE_BREAKS_SETTING, read_csv
from wardrisk.sources.schemas import HOSPITAL_SCHEMAS
from wardrisk.sources.tables import DataFolder, SchemaError


def copy_as_csv(data_dir: str, table_name: str, target_path: Path) -> None:
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    with pa.output_stream(target_path) as stream:
        pyarrow.csv.write_csv(table, stream)


def test_study_runs_on_compressed_csv_exports(spark, tiny_data_dir, tmp_path):
    for name in HOSPITAL_SCHEMAS:
        copy_as_csv(tiny_data_dir, name, tmp_path / f"{name}.csv.gz")
    assert_same_rows(
        study.build_features(spark, str(tmp_path)),
        run_sql(study_sql.FEATURE_TABLE_SQL, tiny_data_dir),
    )


def test_resolves_schema_columns_by_name_and_preserves_leading_zeros(spark, tmp_path):
    content = "ICD_CODE,note,icd_version,seq_num,hadm_id,subject_id\n042,x,9,NA,2,1\n"
    (tmp_path / "diagnoses_icd.csv").write_text(content)
    assert [
        tuple(row) for row in DataFolder(spark, tmp_path)["diagnoses_icd"].collect()
    ] == [(1, 2, None, "042", 9)]


def test_errors_identify_offending_column_or_table(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "subject_id,gender,anchor_age,anchor_year\n1,F,sixty,2150\n"
    )
    (tmp_path / "icustays.csv").write_text("stay_id,subject_id,hadm_id,intime\n")
    tables = DataFolder(spark, tmp_path)
    with pytest.raises(
        PySparkException, match="column anchor_age of .*patients.csv .* no int: sixty"
    ):
        tables["patients"].collect()
    with pytest.raises(SchemaError, match="icustays lacks the column outtime"):
        tables["icustays"]
    with pytest.raises(FileNotFoundError, match="no table admissions"):
        tables["admissions"]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    rows = ["1,1,1,1,"] * 2_000 + ['2,NA,2.5,"two,\n""lines""",']
    (tmp_path / "table.csv").write_text(
        "\n".join(["whole,with gap,a.decimal,text,empty", *rows])
    )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert tuple(df.where("whole = 2").first()) == (2, None, 2.5, 'two,\n"lines"', None)


def test_reads_deliveries_from_partner_files(spark, tiny_data_dir, tmp_path):
    lines = run_sql(
        "FROM extract_lines WHERE line IS NOT NULL ORDER BY line_id", tiny_data_dir
    ).to_pandas()
    received_at = datetime(2024, 3, 10, 2, 30)
    (tmp_path / "deliveries").mkdir()
    for name, rows in lines.groupby("file_name"):
        path = tmp_path / "deliveries" / Path(name).name
        path.write_text("\r\n".join(rows.line), encoding="utf-8")
        os.utime(path, (0, received_at.replace(tzinfo=UTC).timestamp()))

    expected = run_sql(exchange_sql.ACCEPTED_ROWS_SQL, tiny_data_dir).drop_columns(
        "line_id"
    )
    assert_same_rows(
        exchange.read_extract_csv(spark, str(tmp_path)).drop("line_id"), expected
    )
    assert (
        DataFolder(spark, tmp_path)["extract_lines"].first().received_at == received_at
    )


def test_file_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + "".join(f'{number},"a, b"\n' for number in range(2000))
    )
    with sql_settings(
        spark, {LINE_BREAKS_SETTING: "false", "spark.sql.files.maxPartitionBytes": "4k"}
    ):
        rows = (
            read_csv(spark, str(tmp_path / "notes.csv"))
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row[:2] for row in rows) == [
        (number, "a, b") for number in range(2000)
    ]
    assert len({row.task for row in rows}) > 4

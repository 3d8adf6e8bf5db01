"""Helpers for comparing results and overriding Spark settings within a test."""

import math
import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    floats_last = np.argsort(
        [pa.types.is_floating(dtype) for dtype in tables[0].schema.types], kind="stable"
    )

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: [
                (row[index] is not None, row[index]) for index in floats_last
            ],
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual_rows, expected_rows = map(to_sorted_rows, tables)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``df`` as ``{key: value}``, or ``{key: (values)}`` for multiple columns. Fails on duplicate keys."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def pairwise_auc(labels, scores) -> float:
    """Compute the ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def peak_memory_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_scratch_dirs(spark: SparkSession) -> set[Path]:
    """Return the directories of all existing scratch tables and checkpoints."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {
        *checkpoint_dir.glob("wardrisk-scratch-*/*/"),
        *checkpoint_dir.glob("*/rdd-*"),
    }


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Forces large-table query plans on small tables: many partitions, and shuffle joins instead of broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

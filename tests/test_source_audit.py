"""Test the table audit's counts against a Python reference, and check its shuffle keys. All data is synthetic."""

import random
import re

import pytest

from tests.hospital import at
from tests.support import LARGE_DATA_CONF, collect_by_key, executed_plan, sql_settings
from wardrisk.operators import source_audit
from wardrisk.operators.source_audit import (
    PARENT_TABLE_BY_KEY,
    IMPLIED_COLUMNS,
    REQUIRED_COLUMNS,
    FOREIGN_KEYS,
    audit_tables,
)
from wardrisk.sources.schemas import BIGINT, DOUBLE, HOSPITAL_SCHEMAS, INT, TEXT, TIME
from wardrisk.sources.tables import create_small_table

# Keep cardinality low so that many rows are duplicates and many differ in only one column.
VALUES_BY_TYPE = {
    BIGINT: [1, 2, None],
    INT: [9, None],
    DOUBLE: [0.0, -0.0, 1.5, None],
    TEXT: ["K85", "k85", "K85 ", "", None],
    TIME: [at(0), at(1e-9), None],
}


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Generate random rows for each table. Parent tables contain only key 1, and outputevents is empty."""
    rng = random.Random(0)
    rows = {
        name: [
            {field.name: rng.choice(VALUES_BY_TYPE[field.dataType]) for field in schema}
            for _ in range(300)
        ]
        for name, schema in HOSPITAL_SCHEMAS.items()
    }
    return (
        rows
        | {
            parent: [rows[parent][0] | {key: 1}]
            for key, parent in PARENT_TABLE_BY_KEY.items()
        }
        | {"outputevents": []}
    )


def reference_audit_counts(
    table_name: str, rows: list[dict]
) -> tuple[int, int, int, int]:
    dedup_cols = [
        column
        for column in HOSPITAL_SCHEMAS[table_name].names
        if column not in IMPLIED_COLUMNS.get(table_name, ())
    ]
    return (
        len(rows),
        len(rows) - len({tuple(row[column] for column in dedup_cols) for row in rows}),
        sum(any(row[key] != 1 for key in FOREIGN_KEYS[table_name]) for row in rows),
        sum(
            any(row[column] is None for column in REQUIRED_COLUMNS[table_name])
            for row in rows
        ),
    )


def assert_audit_counts(spark, rows_by_table: dict[str, list[dict]]) -> str:
    """Assert that the audit counts match the reference counts, and return the executed plan."""
    tables = {
        name: create_small_table(
            spark, (row.values() for row in rows_by_table[name]), schema
        )
        for name, schema in HOSPITAL_SCHEMAS.items()
    }
    with sql_settings(spark, LARGE_DATA_CONF):
        audit_df = audit_tables(tables)
        counts = collect_by_key(
            audit_df, "table_name", "n_rows", "n_repeats", "n_unmatched", "n_incomplete"
        )
        assert counts == {
            name: reference_audit_counts(name, rows_by_table[name])
            for name in rows_by_table
        }
        return executed_plan(audit_df)


def test_counts_edge_case_rows_exactly_without_partitioning_by_value_columns(spark):
    assert not re.search(
        r"hashpartitioning\(.*(valuenum|icd_code)",
        assert_audit_counts(spark, make_edge_case_rows()),
    )


@pytest.mark.parametrize(
    "values", [[1.0] * 2_000, [*map(float, range(2_000))]], ids=["copies", "no clock"]
)
def test_skewed_key_is_not_shuffled_to_a_single_task(spark, monkeypatch, values):
    monkeypatch.setattr(source_audit, "FEW_ROWS", 1_000)
    rows = make_edge_case_rows()
    rows["chartevents"] += [
        rows["chartevents"][0] | {"charttime": None, "valuenum": value}
        for value in values
    ]

    plan = assert_audit_counts(spark, rows)
    assert re.search(r"hashpartitioning\(stay_id.*valuenum", plan)
    assert not re.search(r"hashpartitioning\(.*labevent_id", plan)

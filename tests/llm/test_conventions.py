"""Tests for the conventions shared by all document operators."""

import pytest
from pyspark.sql.functions import create_map, expr, lit

from tests.llm.corpora import prose
from tests.support import executed_plan
from wardrisk.llm import frames
from wardrisk.llm.decontamination import find_leaks
from wardrisk.llm.licenses import scan_licenses
from wardrisk.llm.line_dedup import dedup_lines
from wardrisk.llm.mixing import mix_sources
from wardrisk.llm.near_dedup import near_duplicates
from wardrisk.llm.pii import find_personal_data
from wardrisk.llm.quality import judge_quality
from wardrisk.llm.substring_dedup import dedup_substrings
from wardrisk.sources.tables import create_small_table

SCHEMA = "doc_id long, text string, source string"

# The email address is synthetic.
TEXT = f"{prose(1, 60)} a@b.invalid All rights reserved."
ROWS = [
    (1, TEXT, "s"),
    (1, TEXT, "s"),
    (2, TEXT, None),
    (2, prose(2, 60), "s"),
    (None, prose(3, 60), "s"),
    (None,) * 3,
]

INTERNAL_COLUMN_NAMES = [
    "document",
    "place",
    "key",
    "group",
    "line",
    "count",
    "_key",
    "_MATCH",
    "_record",
    "odd.name",
]


def leaks(docs):
    items_df = create_small_table(
        docs.sparkSession,
        [(1, prose(1, 20), None)],
        "item_id long, question string, answer string",
    )
    return find_leaks(docs, items_df)


def mix(docs):
    return mix_sources(docs, {"s": 1}, total_share=9, max_epochs=2)


# Each entry is (operator, a column it adds, SQL expression over its output, expected value for each row in ROWS).
OPERATORS = [
    (dedup_lines, "removed_lines", "size(removed_lines)", [0, 0, 1, 0, 0, 0]),
    (dedup_substrings, "removed_spans", "size(removed_spans)", [0, 0, 1, 0, 0, 0]),
    (leaks, "leaks", "size(leaks)", [1, 1, 1, 0, 0, 0]),
    (
        near_duplicates,
        "kept",
        "if(kept, component_id, -component_id)",
        [1, 1, -1, 2, None, None],
    ),
    (mix, "size", "copies", [2, 2, 0, 2, 2, 0]),
    (find_personal_data, "spans", "size(spans)", [1, 1, 1, 0, 0, 0]),
    (scan_licenses, "matches", "size(licenses)", [1, 1, 1, 0, 0, 0]),
    (judge_quality, "n_words", "kept", [True] * 5 + [False]),
]


@pytest.mark.parametrize(("operator", "added", "result", "expected"), OPERATORS)
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, operator, added, result, expected
):
    docs = create_small_table(
        spark, [(*row, i) for i, row in enumerate(ROWS)], f"{SCHEMA}, row int"
    )
    output_df = operator(
        docs.withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, added], create_map(lit(1), lit(2)))
        )
    )
    assert len(set(output_df.columns)) == len(output_df.columns)
    rows = sorted(
        output_df.withColumn("result", expr(result)).collect(),
        key=lambda row: row["row"],
    )
    assert [row["result"] for row in rows] == expected
    assert all(row[name] == {1: 2} for row in rows for name in INTERNAL_COLUMN_NAMES)


@pytest.mark.parametrize("operator", [case[0] for case in OPERATORS])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_small_table(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("operator", [dedup_lines, mix, find_personal_data])
def test_plans_contain_no_python_udfs_or_cross_joins(spark, monkeypatch, operator):
    original_materialize = frames.materialize
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(frames, "materialize", record_plan_and_materialize)
    plans.append(executed_plan(operator(create_small_table(spark, ROWS, SCHEMA))))
    assert len(plans) > 2
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if node in str(plans)
    ]

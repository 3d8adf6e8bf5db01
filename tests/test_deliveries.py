"""Tests for validating and merging delivered CSV lines. The malformed lines are synthetic."""

from tests.hospital import at
from tests.support import assert_same_rows, collect_by_key
from wardrisk.operators.refresh import add_lineage_columns, merge_deliveries
from wardrisk.sources.deliveries import infer_column_types, validate_lines
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import FEATURE_SCHEMA, PARTNER_SCHEMAS
from wardrisk.sources.stored import KeyedTable
from wardrisk.sources.tables import create_small_table
from wardrisk.studies.definition import ID_COLUMNS


def line(**fields: str) -> str:
    return ",".join(fields.get(name, "1") for name in FEATURE_SCHEMA.names)


def make_lines_df(spark, lines, received_hours=None):
    rows = [
        (line_id, "file.csv", received_hours and at(received_hours[line_id]), text)
        for line_id, text in enumerate(lines)
    ]
    return create_small_table(spark, rows, PARTNER_SCHEMAS["extract_lines"])


def validate(spark, lines, received_hours=None):
    return validate_lines(
        make_lines_df(spark, lines, received_hours),
        FEATURE_SCHEMA,
        ID_COLUMNS,
        "aki_outcome",
    )


def test_parses_valid_field_formats(spark):
    cases = [
        ("race", '"A, ""B"""', 'A, "B"'),
        ("race", '""""', '"'),
        ("race", " NA ", " NA "),
        ("race", '"N/A"', None),
        ("race", '""', None),
        ("race", '"' + 'long "" ' * 50_000 + '"', 'long " ' * 50_000),
        ("admission_age", "+007", 7),
        ("admission_age", '"-2147483648"', -(2**31)),
        ("subject_id", "9223372036854775807", 2**63 - 1),
        ("wbc_max", "-.5E+1", -5.0),
        ("wbc_max", "3.", 3.0),
        ("wbc_max", "nan", None),
        ("aids", "", None),
    ]
    delivery = validate(spark, [line(**{column: text}) for column, text, _ in cases])
    rows = delivery.accepted.orderBy("line_id").collect()
    assert [row[column] for row, (column, _, _) in zip(rows, cases, strict=True)] == [
        value for _, _, value in cases
    ]


def test_rejected_lines_report_first_validation_error(spark):
    cases = [
        (line() + ",1", "shape", None),
        (line()[2:], "shape", None),
        (line(race='"open'), "shape", None),
        (line(race='str"ay'), "shape", None),
        (line(race='"closed" '), "shape", None),
        (" ", "shape", None),
        (
            line(admission_age="61.5", wbc_max="high", stay_id=""),
            "type",
            "admission_age",
        ),
        (line(admission_age="2147483648"), "type", "admission_age"),
        (line(admission_age="٣"), "type", "admission_age"),
        (line(aids="1\n"), "type", "aids"),
        *(
            (line(wbc_max=text), "type", "wbc_max")
            for text in (" 1", "1e999", "Infinity", "1d", "0x10", ".", "NAN")
        ),
        (line(hadm_id="NULL", stay_id="", aki_outcome="2"), "id", "hadm_id"),
        (line(aki_outcome="2"), "label", "aki_outcome"),
        (line(aki_outcome=""), "label", "aki_outcome"),
    ]
    skipped = [None, "", ",".join(FEATURE_SCHEMA.names)]
    delivery = validate(spark, [*(text for text, _, _ in cases), *skipped, line()])
    assert collect_by_key(
        delivery.rejected, "line_id", "line", "reason", "column_name"
    ) == dict(enumerate(cases))
    assert delivery.accepted.count() == 1


def test_single_value_can_widen_inferred_column_type(spark):
    dirty_line = line(
        aids="NA",
        dementia="",
        diabetes="0.5",
        wbc_max="high",
        race='"7"',
        bun_max="9" * 20,
    )
    lines = make_lines_df(spark, [line(aids=""), dirty_line, "1,2"])
    types = collect_by_key(
        infer_column_types(lines, FEATURE_SCHEMA),
        "column_name",
        "inferred_type",
        "n_missing",
    )
    assert [
        types[name]
        for name in ("aids", "dementia", "diabetes", "wbc_max", "race", "bun_max")
    ] == [
        ("double", 2),
        ("double", 1),
        ("double", 0),
        ("text", 0),
        ("integer", 0),
        ("double", 0),
    ]


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(spark, tmp_path):
    original = validate(spark, [line(stay_id="1"), line(stay_id="2")]).accepted.select(
        FEATURE_SCHEMA.names
    )
    updates = [
        ("2", "latest", 9),
        ("2", "older", 1),
        ("3", "undated", None),
        ("3", "tied", 5),
        ("3", "", 5),
    ]
    lines = [line(stay_id=stay, race=race) for stay, race, _ in updates]
    received_hours = [hour for _, _, hour in updates]
    accepted = validate(spark, lines, received_hours).accepted

    def merge_batches(table_name: str, batches: list[list[int]]):
        table = KeyedTable(Location(spark, str(tmp_path / table_name)), ["stay_id"])
        table.write(add_lineage_columns(original))
        for batch in batches:
            merge_deliveries(table, accepted.where(accepted.line_id.isin(batch)))
        return table.read()

    single_batch_df = merge_batches("at_once", [[0, 1, 2, 3, 4]])
    expected = {1: ("1", "kept"), 2: ("latest", "updated"), 3: (None, "inserted")}
    assert collect_by_key(single_batch_df, "stay_id", "race", "action") == expected
    assert_same_rows(
        merge_batches("piecemeal", [[2], [0, 4], [1, 3], [0, 2]]), single_batch_df
    )

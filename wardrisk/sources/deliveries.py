"""Validation of CSV feature rows delivered by partners. Each line is validated independently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardrisk.functions.csv_fields import inferred_type, parse_field, split_record
from wardrisk.functions.sql_text import literal, quoted
from wardrisk.workspace import materialize


@dataclass(frozen=True)
class Delivery:
    """Validation result for a partner delivery.

    ``accepted`` holds line_id, received_at and the typed columns; ``rejected`` holds the invalid lines and their
    rejection reasons.
    """

    accepted: DataFrame
    rejected: DataFrame


def validate_lines(
    lines: DataFrame, schema: StructType, id_cols: Sequence[str], label_col: str
) -> Delivery:
    """Parse the lines once and split them into accepted and rejected rows. Empty lines and headers are skipped.

    The rejection reason is the first failing check, in the order 'shape', 'type', 'id', 'label'; column_name is the
    leftmost column that fails that check.
    """
    cast_exprs = [
        f"{parse_field(f'_fields[{i}]', field.dataType.simpleString())} AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    ]
    typed_df = _parse_lines(lines, schema).selectExpr("*", *cast_exprs)

    cast_failed = {
        name: f"_fields[{i}] IS NOT NULL AND {quoted(name)} IS NULL"
        for i, name in enumerate(schema.names)
    }
    checks = {
        "type": _first_match_sql(cast_failed),
        "id": _first_match_sql(
            {
                name: f"{quoted(name)} IS NULL"
                for name in schema.names
                if name in id_cols
            }
        ),
        "label": _first_match_sql(
            {label_col: f"({quoted(label_col)} IN (0, 1)) IS NOT TRUE"}
        ),
    }
    checked_df = typed_df.selectExpr(
        "*", *(f"{expr} AS _{check}" for check, expr in checks.items())
    )
    reason_expr = _first_match_sql(
        {"shape": "_fields IS NULL"}
        | {check: f"_{check} IS NOT NULL" for check in checks}
    )
    result_df = materialize(
        checked_df.selectExpr(
            "line_id",
            "file_name",
            "received_at",
            *map(quoted, schema.names),
            f"{reason_expr} AS reason",
            "if(_fields IS NULL, NULL, coalesce(_type, _id, _label)) AS column_name",
            f"if({reason_expr} IS NULL, NULL, line) AS line",
        )
    )
    return Delivery(
        accepted=result_df.where("reason IS NULL").select(
            "line_id", "received_at", *map(quoted, schema.names)
        ),
        rejected=result_df.where("reason IS NOT NULL").select(
            "line_id", "file_name", "reason", "column_name", "line"
        ),
    )


def infer_column_types(lines: DataFrame, schema: StructType) -> DataFrame:
    """Infer each column's type per file from its well-formed lines, along with n_rows and n_missing."""
    fields = _parse_lines(lines, schema).selectExpr(
        "file_name", "posexplode(_fields) AS (position, field)"
    )
    column_stats = fields.groupBy("file_name", "position").agg(
        F.expr(inferred_type("field")).alias("inferred_type"),
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(field IS NULL) AS n_missing"),
    )
    return column_stats.selectExpr(
        "file_name",
        f"array({', '.join(map(literal, schema.names))})[position] AS column_name",
        "inferred_type",
        "n_rows",
        "n_missing",
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Filter out empty lines and headers, and split the remaining lines into a ``_fields`` array."""
    line = col("line")
    records = lines.where((line != "") & ~line.startswith(f"{schema.names[0]},"))
    return records.withColumn("_fields", F.expr(split_record("line", len(schema))))


def _first_match_sql(conditions: dict[str, str]) -> str:
    """Build a CASE expression that returns the first name whose condition is true, or null if none is."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {cond} THEN {literal(name)}" for name, cond in conditions.items()
        )
        + " END"
    )

"""Readers for external CSV files: hospital exports, feature tables and partner deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from wardrisk.functions.csv_fields import NULL_MARKERS, inferred_type, parse_field
from wardrisk.functions.sql_text import literal, quoted
from wardrisk.workspace import materialize

LINE_BREAKS_SETTING = "spark.wardrisk.csv.lineBreaks"

SPARK_TYPES = {"integer": "bigint", "double": "double", "text": "string"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain or compressed CSV files with a header, converting common missing-value markers to null.

    With a ``schema``, columns are matched by name and extra columns are dropped; a value that cannot be cast fails the
    job with an error naming the column. Without one, types are inferred from all values, which costs an extra scan.

    Files that may contain multiline fields are not splittable. Files are split across tasks only if the schema has no
    string column, or if the session sets ``spark.wardrisk.csv.lineBreaks`` to false.
    """
    return _cast_to_schema(
        spark.read.options(**_csv_options(spark, schema)).csv(path), schema, path
    )


def stream_csv(
    reader: DataStreamReader, spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Streaming version of ``read_csv``. New files must have the same header as the existing ones."""
    options = _csv_options(spark, schema)
    return _cast_to_schema(
        reader.options(**options).csv(
            path, spark.read.options(**options).csv(path).schema
        ),
        schema,
        path,
    )


def read_delivered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw, unvalidated lines of a directory's files as (line_id, file_name, received_at, line).

    ``received_at`` is the file modification time in UTC. The result is materialized to keep ``line_id`` stable.
    """
    lines = spark.read.text(input_dir).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
        " AS received_at",
        "value AS line",
    )
    return materialize(lines)


def _csv_options(
    spark: SparkSession, schema: StructType | None
) -> dict[str, str | bool]:
    has_strings = schema is None or any(
        field.dataType == StringType() for field in schema
    )
    multiline = (
        has_strings and spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
    )
    return {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType | None, path: str
) -> DataFrame:
    nulls_sql = ", ".join(map(literal, NULL_MARKERS))
    df = raw_df.selectExpr(
        *(
            f"if({name} IN ({nulls_sql}), NULL, {name}) AS {name}"
            for name in map(quoted, raw_df.columns)
        )
    )
    if schema is None:
        exploded_df = df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, raw_df.columns))})) AS (position, field)"
        )
        inferred = dict(
            exploded_df.groupBy("position").agg(expr(inferred_type("field"))).collect()
        )
        types = {
            name: SPARK_TYPES[inferred.get(i, "text")]
            for i, name in enumerate(raw_df.columns)
        }
    else:
        declared = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        types = {
            name: declared[name.lower()]
            for name in raw_df.columns
            if name.lower() in declared
        }
    return df.selectExpr(
        *(_strict_cast_sql(name, data_type, path) for name, data_type in types.items())
    )


def _strict_cast_sql(name: str, data_type: str, path: str) -> str:
    column = quoted(name)
    error_prefix = literal(
        f"column {name} of {path} holds a value that is no {data_type}: "
    )
    cast_expr = f"coalesce({parse_field(column, data_type)}, raise_error({error_prefix} || {column}))"
    return f"if({column} IS NULL, NULL, {cast_expr}) AS {column}"

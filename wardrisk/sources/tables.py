"""Input table loading and schema validation."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardrisk.functions.sql_text import quoted
from wardrisk.session import apply_defaults
from wardrisk.sources.csv_files import read_csv, read_delivered_lines, stream_csv
from wardrisk.sources.folders import Location
from wardrisk.sources.schemas import CASE_TABLES, SCHEMAS, case_schema

TableSet = Mapping[str, DataFrame]

TABLE_SUFFIXES = (".parquet", ".csv", ".csv.gz")
DELIVERIES_FOLDER = "deliveries"

# Maps each declared type to the source types that can be upcast to it without loss.
NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns declared in ``schema``, replacing NaN with null. No rows are dropped."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    columns = []
    for field in schema:
        actual = source_types.get(field.name.lower())
        expected = field.dataType.simpleString()
        if actual is None:
            raise SchemaError(f"table {table_name} lacks the column {field.name}")
        if actual != expected and actual not in NARROWER_TYPES.get(expected, ()):
            raise SchemaError(
                f"column {field.name} of table {table_name} is {actual}, which does not fit {expected}"
            )
        cast_expr = f"cast({quoted(field.name)} AS {expected})"
        if expected == "double":
            cast_expr = f"nanvl({cast_expr}, NULL)"
        columns.append(f"{cast_expr} AS {quoted(field.name)}")
    return df.selectExpr(*columns)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as settings or fitted values.

    It is built from Arrow data, so Spark knows its size and reads it without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class DataFolder(Mapping[str, DataFrame]):
    """A lazily loaded mapping of table names to DataFrames for a data directory.

    Each table is stored at ``<name>.parquet``, ``<name>.csv`` or ``<name>.csv.gz``, as a file or a directory. The
    extract_lines table may instead be read from a ``deliveries`` directory containing the partners' raw files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = apply_defaults(spark)
        self._folder = Location(spark, str(path))
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._scan_table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in (*SCHEMAS, *CASE_TABLES) if self._find(name))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def check(self, names: Iterable[str]) -> None:
        """Validate table schemas up front, so a job fails before its first stage rather than hours into the run."""
        self._opened.update({name: self[name] for name in names})

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream a table's existing and newly arriving files with the declared schema."""
        parent_dir, _, file_name = self.location(name).path.rpartition("/")
        # The file source treats a plain path as a directory. A glob pattern can also match a single file.
        pattern = f"{parent_dir}/{{{file_name}}}"
        schema = self[name].schema
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        ).option("maxFileAge", "36500d")
        if file_name.endswith(".parquet"):
            return conform_to_schema(
                reader.schema(schema).parquet(pattern), schema, name
            )
        return conform_to_schema(
            stream_csv(reader, self.spark, pattern, schema), schema, name
        )

    def location(self, name: str) -> Location:
        table_location = self._find(name)
        if table_location is None:
            raise FileNotFoundError(f"there is no table {name} in {self._folder.path}")
        return table_location

    def _find(self, name: str) -> Location | None:
        paths = [name + suffix for suffix in TABLE_SUFFIXES] + (
            [DELIVERIES_FOLDER] if name == "extract_lines" else []
        )
        return next(
            filter(Location.exists, (self._folder / path for path in paths)), None
        )

    def _scan_table(self, name: str) -> DataFrame:
        if name not in SCHEMAS and name not in CASE_TABLES:
            raise KeyError(name)
        path = self.location(name).path
        if path.endswith(DELIVERIES_FOLDER):
            return read_delivered_lines(self.spark, path)
        if path.endswith(".parquet"):
            raw_df = self.spark.read.parquet(path)
            return conform_to_schema(
                raw_df, SCHEMAS.get(name) or case_schema(raw_df.columns), name
            )
        schema = SCHEMAS.get(name) or case_schema(
            self.spark.read.csv(path, header=True).columns
        )
        return conform_to_schema(read_csv(self.spark, path, schema), schema, name)

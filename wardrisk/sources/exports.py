"""Exports of tables and reports for external tools, written as plain files directly under a caller-supplied directory.

Rows are first written to a hidden staging directory, so a failure at that stage leaves the previous export intact.
Writing a manifest to the staging directory commits the new export. Its files are then renamed to fixed names
(``rows-000000.csv`` and so on), overwriting those of the previous export. Any surplus files from the previous export
are overwritten with zero-row files, so readers of the directory see each row exactly once. The manifest is moved last.

A job that fails after the commit leaves its manifest and remaining files in the staging directory. The next ``read`` or
``write`` completes the renames without recomputing anything. Until then, external tools see a mix of both exports.

A run only deletes its own staging directory and never modifies files that were not written by an export. Concurrent
writers, and reads during a write, are not supported.
"""

import json
import re
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from wardrisk.concurrency import run_concurrently
from wardrisk.functions.sql_text import quoted
from wardrisk.sources.folders import Location

MANIFEST = "_export.json"
STAGING_PREFIX = "_staging-"
STAGED_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*[-.]c([0-9]+)\..*")

# RFC 4180 quoting. Whitespace is preserved and only empty fields represent null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
ROWS_PER_FILE = 2_000_000


class Export(ABC):
    """Base class for file exports that are overwritten on each write."""

    extension: str

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the export with ``df`` and return the exported rows. ``df`` may be derived from this export."""
        self.recover()
        staging = self.folder / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            self._commit(df, staging)
            self._publish(staging)
        finally:
            if not (staging / MANIFEST).exists():
                staging.remove()
        return self.read()

    def recover(self) -> None:
        """Finish publishing any committed export that was interrupted during its renames."""
        for name in self.folder.names():
            if (
                name.startswith(STAGING_PREFIX)
                and (self.folder / name / MANIFEST).exists()
            ):
                self._publish(self.folder / name)

    def write_sorted(self, df: DataFrame, *sort_cols: str | Column) -> DataFrame:
        """Export ``df`` globally sorted: within each file, and across files in file name order."""
        return self.write(df.orderBy(*sort_cols))

    def read(self) -> DataFrame:
        """Read the latest committed export. Raises FileNotFoundError if there is none."""
        self.recover()
        if not (self.folder / MANIFEST).exists():
            raise FileNotFoundError(
                f"there is no complete export in {self.folder.path}"
            )
        reader = self._reader().schema(
            StructType.fromJson(_read_manifest(self.folder)["schema"])
        )
        return reader.option("pathGlobFilter", f"rows-*.{self.extension}").load(
            self.folder.path
        )

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory."""

    @abstractmethod
    def _reader(self) -> DataFrameReader:
        """Return a reader for the format written by ``_save``."""

    def _commit(self, df: DataFrame, staging: Location) -> None:
        staged_files = self._stage(df, staging / "rows")
        n_previous = (
            _read_manifest(self.folder)["files"]
            if (self.folder / MANIFEST).exists()
            else 0
        )
        if len(staged_files) < n_previous:
            empty_file_bytes = (
                staging / "empty" / self._stage(df.limit(0), staging / "empty")[0]
            ).read_bytes()
            (staging / "empty").remove()
            for index in range(len(staged_files), n_previous):
                staged_files.append(f"empty-{index}")
                (staging / "rows" / staged_files[-1]).create(empty_file_bytes)

        new_names = set(map(self._name_of, range(n_previous, len(staged_files))))
        if conflicts := new_names.intersection(self.folder.names()):
            raise FileExistsError(
                f"{min(conflicts)} in {self.folder.path} is not part of an earlier export"
            )

        # Write to a temporary file and rename it, so a partially written manifest is never visible.
        manifest = {
            "files": len(staged_files),
            "staged": staged_files,
            "schema": df.schema.jsonValue(),
        }
        (staging / "_draft").create(json.dumps(manifest).encode())
        (staging / "_draft").move_to(staging / MANIFEST)

    def _publish(self, staging: Location) -> None:
        """Move the remaining staged files into place. Safe to retry after a failure at any point."""
        remaining = set((staging / "rows").names())
        moves = [
            (name, index)
            for index, name in enumerate(_read_manifest(staging)["staged"])
            if name in remaining
        ]

        def move_file(name: str, index: int) -> None:
            (staging / "rows" / name).move_to(self.folder / self._name_of(index))

        run_concurrently(self.folder.spark, lambda args: move_file(*args), moves)
        (staging / MANIFEST).move_to(self.folder / MANIFEST)

    def _stage(self, df: DataFrame, folder: Location) -> list[str]:
        self._save(df, folder.path)
        matches = filter(None, map(STAGED_FILE_PATTERN.fullmatch, folder.names()))
        return [
            match[0]
            for match in sorted(
                matches, key=lambda match: (int(match[1]), int(match[2]))
            )
        ]

    def _name_of(self, index: int) -> str:
        return f"rows-{index:06d}.{self.extension}"


class ParquetExport(Export):
    extension = "parquet"

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet")


class CsvExport(Export):
    """CSV export with a header. Lossless, except that NaN and empty strings are written empty and read back as null."""

    extension = "csv"

    def _save(self, df: DataFrame, path: str) -> None:
        null_exprs = {
            "double": "nanvl({}, NULL)",
            "float": "nanvl({}, NULL)",
            "string": "nullif({}, '')",
        }
        columns = [
            f"{null_exprs.get(dtype, '{}').format(quoted(name))} AS {quoted(name)}"
            for name, dtype in df.dtypes
        ]
        df.selectExpr(*columns).write.options(
            **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, extension="tmp"
        ).csv(path)

    def _reader(self) -> DataFrameReader:
        return exported_csv_reader(self.folder.spark)


def exported_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for CSV files written by ``CsvExport``. Without a schema, all columns are read as strings."""
    return spark.read.format("csv").options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )


def _read_manifest(folder: Location) -> dict:
    return json.loads((folder / MANIFEST).read_text())

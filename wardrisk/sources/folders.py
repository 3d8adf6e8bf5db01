"""Hadoop FileSystem wrapper for handling small non-tabular files on any storage that Spark supports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def signature(self) -> list[int]:
        """Return size in bytes, file count and modification time as a cheap fingerprint for change detection."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        status = self._file_system.getFileStatus(self._hadoop_path)
        return [
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        ]

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes = b"") -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file to ``target``, atomically overwriting it if it exists."""
        if not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Raises FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this directory. Only use on directories created by the current application."""
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

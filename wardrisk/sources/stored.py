"""Versioned storage for tables and models with atomic commits.

Every write goes to a new numbered subdirectory, which becomes visible only once its commit marker exists. Readers
use the latest committed version, so overwrites are atomic and partial writes are never read. Concurrent writers
to the same table are not supported.

An application deletes its own versions once they have been superseded twice, which bounds storage for streaming
jobs while letting readers of the previous version finish. Versions from earlier runs are left in place;
``obsolete_versions`` lists them for use by a retention policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from wardrisk.sources.folders import Location

MANIFEST = "_manifest.json"
COMMIT_MARKER = "_COMPLETE"
VERSION_NAME_PATTERN = re.compile(r"v[0-9]{9}")

SNAPSHOT = "snapshot"
CHANGES = "changes"
DROPPED = "dropped"

# Versions written by this process, as (application ID, path) pairs.
_versions_written_by_process: set[tuple[str, str]] = set()


@dataclass(frozen=True)
class Version:
    """A committed version. ``notes`` holds arbitrary metadata recorded by the writer."""

    folder: Location
    kind: str
    notes: dict[str, Any]


class VersionedFolder:
    """A directory of numbered versions, where the latest committed version is the current one."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def exists(self) -> bool:
        return self.current() is not None

    def current(self) -> Version | None:
        latest = next(self._complete_versions(), None)
        return latest if latest and latest.kind != DROPPED else None

    def drop(self) -> bool:
        """Soft-delete the content by committing a tombstone version. Returns whether it existed; a no-op if not."""
        existed = self.exists()
        if existed:
            self._publish(DROPPED, lambda path: None, {})
        return existed

    def obsolete_versions(self) -> list[str]:
        """Return the paths of superseded and abandoned versions, which new readers will never open."""
        return [folder.path for folder in self._replaced(times=1)]

    def _replaced(self, times: int) -> list[Location]:
        base_versions = (
            version for version in self._complete_versions() if version.kind != CHANGES
        )
        cutoff = next(islice(base_versions, times - 1, None), None)
        folders = [self.folder / name for name in self._version_names()]
        return [
            folder for folder in folders if cutoff and folder.path < cutoff.folder.path
        ]

    def _publish(
        self, kind: str, save_fn: Callable[[str], None], metadata: dict[str, Any]
    ) -> Version:
        last_version = max((int(name[1:]) for name in self._version_names()), default=0)
        folder = self.folder / f"v{last_version + 1:09d}"
        save_fn(folder.path)
        (folder / MANIFEST).create(
            json.dumps({"kind": kind, "notes": metadata}).encode()
        )
        (folder / COMMIT_MARKER).create()

        app_id = self.folder.spark.sparkContext.applicationId
        _versions_written_by_process.add((app_id, folder.path))
        for expired in (
            self._replaced(times=2) if kind == SNAPSHOT and last_version > 1 else ()
        ):
            if (app_id, expired.path) in _versions_written_by_process:
                _versions_written_by_process.remove((app_id, expired.path))
                expired.remove()
        return Version(folder, kind, metadata)

    def _version_names(self) -> list[str]:
        return [
            name for name in self.folder.names() if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _complete_versions(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for name in reversed(self._version_names()):
            folder = self.folder / name
            if (folder / COMMIT_MARKER).exists():
                yield Version(folder, **json.loads((folder / MANIFEST).read_text()))

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot followed by its change sets, oldest first."""
        versions = []
        for version in self._complete_versions():
            if version.kind == DROPPED:
                break
            versions.insert(0, version)
            if version.kind == SNAPSHOT:
                return versions
        raise FileNotFoundError(f"nothing complete is stored in {self.folder.path}")


class StoredModel(VersionedFolder):
    """Versioned storage for a fitted Spark ML model or pipeline."""

    def write(self, model: Transformer) -> None:
        self._publish(SNAPSHOT, model.save, {})

    def read(self) -> Transformer:
        return DefaultParamsReader.loadParamsInstance(
            self._live_versions()[0].folder.path, self.folder.spark
        )


class StoredTable(VersionedFolder):
    """A versioned Parquet table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        return self._open(self._live_versions()[0])

    def write(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the persisted rows."""
        return self._open(self._publish_rows(SNAPSHOT, df, metadata))

    def _publish_rows(
        self, kind: str, df: DataFrame, metadata: dict[str, Any]
    ) -> Version:
        return self._publish(
            kind, df.write.parquet, metadata | {"schema": df.schema.jsonValue()}
        )

    def _open(self, version: Version) -> DataFrame:
        return self.folder.spark.read.schema(
            StructType.fromJson(version.notes["schema"])
        ).parquet(version.folder.path)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per primary key that supports upserts and deletes.

    A merge writes only a change set, so its cost is independent of table size. Reads apply the change sets to the
    latest snapshot; after ``max_change_sets`` merges they are compacted into a new snapshot. Keys must be non-null.
    """

    def __init__(
        self, folder: Location, keys: Sequence[str], max_change_sets: int = 16
    ) -> None:
        super().__init__(folder)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        snapshot, *change_sets = map(self._open, self._live_versions())
        if not change_sets:
            return snapshot
        changes = self._latest_changes(change_sets)
        unchanged = snapshot.join(changes, self.keys, "left_anti").select(
            snapshot.columns
        )
        return unchanged.unionByName(changes.where(~col("_deleted")).drop("_deleted"))

    def merge(self, upserts: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Atomically upsert the rows in ``upserts`` and delete the rows matching ``deleted_keys``.

        Each key may appear at most once across both inputs. Merges are idempotent.
        """
        if not self.exists():
            self.write(upserts)
            return
        changes = upserts.withColumn("_deleted", lit(False))
        if deleted_keys is not None:
            deletes = deleted_keys.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        self._publish_rows(CHANGES, changes, {})
        if len(self._live_versions()) > self.max_change_sets:
            self.write(self.read())

    def _latest_changes(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        sequenced = (
            changes.withColumn("_set", lit(seq))
            for seq, changes in enumerate(change_sets)
        )
        dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_set"))
        ranked = reduce(DataFrame.unionByName, sequenced).withColumn(
            "_age", row_number().over(dedup_window)
        )
        return ranked.where("_age = 1").drop("_set", "_age")

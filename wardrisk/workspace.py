"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate tables are written there rather than kept on executors, so losing an executor loses no result. Each
lasts until it is released, until the ``Scratch`` block that made it ends, or else until the application ends.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardrisk.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_scratch_paths: dict[str, str] = {}
_shipped_app_ids: set[str] = set()
_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_owner", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


class ScratchScope:
    """Context manager that tracks the scratch tables and checkpoints created inside it and deletes them on exit."""

    def __enter__(self) -> ScratchScope:
        self._folders: list[Location] = []
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        for folder in self._folders:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if needed and transfer it to the parent scope, if any, so it outlives this one."""
        materialized_df = (
            df if _folder_by_df.get(df) in self._folders else materialize(df)
        )
        self._folders.remove(_folder_by_df[materialized_df])
        _register_folder(self._outer, _folder_by_df[materialized_df])
        return materialized_df


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _lock:
        path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not path:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="wardrisk-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    return Location(spark, path)


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return Location(spark, str(output_dir))
    return shared_folder(spark) / f"wardrisk-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Location:
    """Return a unique location for intermediate data without creating the directory."""
    return _register_folder(
        _active_scope.get(), _application_folder(spark) / uuid.uuid4().hex
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so a small result can be broadcast
    instead of shuffling the large side of a join.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder.path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory. Unlike ``materialize``, this preserves its partitioning."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _folder_by_df[checkpointed_df] = _register_folder(
        _active_scope.get(), Location(df.sparkSession, checkpoint_path)
    )
    return checkpointed_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` or ``checkpoint`` results. Other DataFrames are ignored.

    Released DataFrames must not be read again.
    """
    for df in dfs:
        if df in _folder_by_df:
            _folder_by_df.pop(df).remove()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributes.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_location = (
            _application_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        zip_location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.path)
        _shipped_app_ids.add(app_id)


def _application_folder(spark: SparkSession) -> Location:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_paths:
            root = shared_folder(spark) / f"wardrisk-scratch-{uuid.uuid4().hex}"
            root.create_temporary_folder()
            _scratch_paths[app_id] = root.path
    return Location(spark, _scratch_paths[app_id])


def _register_folder(scope: ScratchScope | None, folder: Location) -> Location:
    if scope is not None:
        scope._folders.append(folder)
    return folder

"""Base classes for estimators and fitted models.

They extend Spark ML's ``Estimator`` and ``Model``, so they can be used in a ``Pipeline`` and persisted with it.
Parameters and fitted state are dataclass fields. Features are regular columns and are always resolved by name.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from itertools import count
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from wardrisk.sources.folders import Location
from wardrisk.studies.definition import ID_COLUMNS
from wardrisk.studies.pancreatitis import LABEL

SAMPLING_COLUMNS = ("split", "class_test_rows", "fold")

# Spark ML reads the class name of a saved pipeline stage from this file.
METADATA_FILE = "metadata/part-00000"

_SERIALIZABLE_TYPES: dict[str, type] = {}


class Saved:
    """Mixin that registers a dataclass for use in saved models. Unregistered classes are never deserialized."""

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        _SERIALIZABLE_TYPES[_qualified_name(cls)] = cls


def _qualified_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__name__}"


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the non-feature columns. ``key`` is an integer column that uniquely identifies a row."""

    label: str = LABEL
    key: str = "stay_id"
    ids: tuple[str, ...] = ID_COLUMNS

    def features(self, df: DataFrame) -> list[str]:
        """Return all columns except the label, key, ID and sampling columns. Missing ID columns are ignored."""
        return [
            name
            for name in df.columns
            if name not in (*self.ids, self.key, self.label, *SAMPLING_COLUMNS)
        ]


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    columns = set(df.columns)
    missing = [name for name in features if name not in columns]
    if missing:
        raise ValueError(
            f"the table lacks features that were fitted: {', '.join(missing)}"
        )


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose parameters are dataclass fields."""

    roles: ColumnRoles = field(default=ColumnRoles(), kw_only=True)

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class Fitted(Saved, Model, MLWritable, MLReadable):
    """A model whose state is held in dataclass fields and saved as JSON, with DataFrame fields saved as Parquet."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: Fitted) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model_dir = Location(self.sparkSession, path)
        part_names = (f"part-{index}" for index in count())

        def encode(value: Any) -> Any:
            if isinstance(value, Saved):
                state = {f.name: encode(getattr(value, f.name)) for f in fields(value)}
                return {"type": _qualified_name(type(value)), "fields": state}
            if isinstance(value, DataFrame):
                name = next(part_names)
                value.write.parquet((model_dir / name).path)
                return {"type": "table", "name": name}
            if isinstance(value, PipelineModel):
                name = next(part_names)
                value.save((model_dir / name).path)
                return {"type": "pipeline", "name": name}
            if isinstance(value, np.ndarray):
                return {
                    "type": "array",
                    "dtype": value.dtype.str,
                    "shape": value.shape,
                    "cells": value.tolist(),
                }
            if isinstance(value, dict):
                return {
                    "type": "dict",
                    "fields": {name: encode(item) for name, item in value.items()},
                }
            if isinstance(value, (list, tuple)):
                return [encode(item) for item in value]
            return value

        metadata = {
            "class": _qualified_name(type(self.model)),
            "state": encode(self.model),
        }
        (model_dir / METADATA_FILE).create(json.dumps(metadata).encode())


class _ModelReader(MLReader):
    def load(self, path: str) -> Fitted:
        model_dir = Location(self.sparkSession, path)

        def decode(value: Any) -> Any:
            if isinstance(value, list):
                return [decode(item) for item in value]
            if not isinstance(value, dict):
                return value
            if value["type"] == "table":
                return self.sparkSession.read.parquet((model_dir / value["name"]).path)
            if value["type"] == "pipeline":
                return PipelineModel.load((model_dir / value["name"]).path)
            if value["type"] == "array":
                return np.array(value["cells"], value["dtype"]).reshape(value["shape"])
            state = {name: decode(item) for name, item in value["fields"].items()}
            return (
                state
                if value["type"] == "dict"
                else _SERIALIZABLE_TYPES[value["type"]](**state)
            )

        return decode(json.loads((model_dir / METADATA_FILE).read_text())["state"])

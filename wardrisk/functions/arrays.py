"""Pack numeric columns into a single array column and convert it to a NumPy matrix inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wardrisk.functions.sql_text import quoted


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression that packs the given columns into an ``array<double>``."""
    return f"cast(array({', '.join(f'double({quoted(name)})' for name in features)}) AS array<double>)"


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a ``feature_array`` column to a matrix of shape ``(n_rows, width)``, with nulls as NaN."""
    column = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)

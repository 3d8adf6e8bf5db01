"""Pack the rows of NumPy blocks into binary payloads for efficient shuffling.

All rows of a block that share a group key are serialized into the binary columns of one Spark row. The shuffle
then moves a few large values instead of many small ones, and the receiving task reads them without parsing.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa


def pack_groups(
    group_keys: Mapping[str, np.ndarray | int], **arrays: np.ndarray
) -> dict[str, np.ndarray | list[bytes]]:
    """Return columns with one packed row per distinct group key. Key parts are integer arrays or integer scalars."""
    n_rows = len(next(iter(arrays.values())))
    key_matrix = np.array(
        [np.broadcast_to(part, n_rows) for part in group_keys.values()], np.int64
    )
    order = np.lexsort(key_matrix)
    starts = np.flatnonzero(np.diff(key_matrix[:, order], prepend=-1).any(axis=0))
    groups = np.split(order, starts)[1:]
    payloads = {
        name: [values.take(indices, axis=0).tobytes() for indices in groups]
        for name, values in arrays.items()
    }
    return dict(zip(group_keys, key_matrix[:, order[starts]])) | payloads


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return (value, indices) for each distinct value in a non-negative integer array, in ascending order."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def unpack_payloads(
    payloads: pa.ChunkedArray, dtype: type, width: int | None = None
) -> np.ndarray:
    """Deserialize a column of binary payloads into one vector, or into a matrix if ``width`` is given."""
    values = np.frombuffer(b"".join(payloads.to_pylist()), dtype)
    return values if width is None else values.reshape(-1, width)


def count_salt_buckets(n_rows: np.ndarray, max_bucket_rows: int) -> np.ndarray:
    """Return the number of salt buckets each group needs to average at most ``max_bucket_rows`` rows per bucket."""
    return -(-n_rows // max_bucket_rows)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return well-mixed 64-bit hashes of integer keys."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    hashes = keys.astype(np.uint64) + golden_ratio
    for shift in (32, 29, 32):
        hashes *= golden_ratio
        hashes ^= hashes >> shift
    return hashes


def assign_salt_buckets(keys: np.ndarray, n_shares: np.ndarray | int) -> np.ndarray:
    """Assign each row to one of ``n_shares`` salt buckets by key hash, to split a skewed group evenly."""
    return (hash_keys(keys) >> 32).astype(np.int64) % n_shares

"""Copy the sample tables, injecting key skew, missing values, edge-case strings and duplicate rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wardrisk.sources.schemas import CASE_TABLES, SCHEMAS

NON_NULLABLE_COLUMNS = {
    "subject_id",
    "hadm_id",
    "stay_id",
    "labevent_id",
    "aki_outcome",
    "line_id",
    "file_name",
    "model",
}
HOT_KEYS = {
    "labevents": "subject_id",
    "diagnoses_icd": "subject_id",
    "chartevents": "stay_id",
    "outputevents": "stay_id",
    "risk_scores": "model",
}
NULL_LIKE_STRINGS = ["", " ", "nan", "NA"]
EDGE_CASE_STRINGS = [
    *NULL_LIKE_STRINGS,
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf\r",
    "\\",
    "ı21",
    "😀",
    "￮",
]


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for name in (*SCHEMAS, *CASE_TABLES):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        if name == "labevents":
            # Rows that share an ID must stay identical, so assign unique IDs before corrupting them.
            table = table.set_column(0, "labevent_id", pa.array(np.arange(len(table))))
        table = (
            _add_duplicate_features(table, rng)
            if name in CASE_TABLES
            else _corrupt_cells(table, rng)
        )
        if name in HOT_KEYS:
            table = _add_key_skew(table, HOT_KEYS[name], rng)
            table = pa.concat_tables(
                [table, table.take(rng.integers(0, len(table), len(table) // 10))]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _replace(table: pa.Table, column: str, mask: np.ndarray, values) -> pa.Table:
    return table.set_column(
        table.column_names.index(column),
        column,
        pc.if_else(mask, values, table[column]),
    )


def _corrupt_cells(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    for field in table.schema:
        if field.name in NON_NULLABLE_COLUMNS:
            continue
        table = _replace(
            table,
            field.name,
            rng.random(len(table)) < 0.02,
            pa.scalar(None, field.type),
        )
        if pa.types.is_floating(field.type):
            table = _replace(
                table, field.name, rng.random(len(table)) < 0.02, float("nan")
            )
        elif pa.types.is_string(field.type):
            edge_cases = pa.array(EDGE_CASE_STRINGS).take(
                rng.integers(0, len(EDGE_CASE_STRINGS), len(table))
            )
            table = _replace(
                table, field.name, rng.random(len(table)) < 0.05, edge_cases
            )
    return table


def _add_key_skew(table: pa.Table, key: str, rng: np.random.Generator) -> pa.Table:
    """Reassign about a third of the rows to the most frequent key."""
    hot_key = max(
        pc.value_counts(table[key]).to_pylist(), key=lambda entry: entry["counts"]
    )["values"]
    return _replace(table, key, rng.random(len(table)) < 1 / 3, hot_key)


def _add_duplicate_features(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Copy the first row's features into about a third of the rows."""
    duplicate_mask = rng.random(len(table)) < 1 / 3
    for column in set(table.column_names) - NON_NULLABLE_COLUMNS:
        table = _replace(table, column, duplicate_mask, table[column][0])
    return table

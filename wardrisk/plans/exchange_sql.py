"""DuckDB reference queries for the CSV exchange jobs."""

from wardrisk.functions.csv_fields import NULL_MARKERS
from wardrisk.sources.schemas import FEATURE_SCHEMA

_COLUMN_NAMES = FEATURE_SCHEMA.names
_COLUMN_TYPES = [field.dataType.simpleString() for field in FEATURE_SCHEMA]
_LABEL_POSITION = _COLUMN_NAMES.index("aki_outcome") + 1


def _matches_type(value: str, dtype: str) -> str:
    return rf"""CASE {dtype}
        WHEN 'int' THEN regexp_full_match({value}, '[+-]?\d+') AND try_cast({value} AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match({value}, '[+-]?\d+') AND try_cast({value} AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match({value}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           AND coalesce(isfinite(try_cast({value} AS DOUBLE)), false)
        ELSE true END"""


# A line is well formed if it has the expected field count and rejoining its fields reproduces the original line.
_PARSED_LINES = f"""
SELECT * EXCLUDE (raw), len(raw) = {len(_COLUMN_NAMES)} AND array_to_string(raw, ',') = line AS well_formed,
       [if(text IN {list(NULL_MARKERS)}, NULL, text)
        FOR text IN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw]] AS fields
FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM extract_lines
      WHERE line <> '' AND NOT starts_with(line, 'subject_id,'))
"""

_VALIDATED_LINES = f"""
SELECT *,
       [i FOR i IN range(1, {len(_COLUMN_NAMES) + 1})
        IF fields[i] IS NOT NULL AND NOT {_matches_type("fields[i]", f"{_COLUMN_TYPES}[i]")}][1] AS unfit,
       [i FOR i IN [1, 2, 3] IF fields[i] IS NULL][1] AS absent_id,
       CASE WHEN NOT well_formed THEN 'shape' WHEN unfit IS NOT NULL THEN 'type' WHEN absent_id IS NOT NULL THEN 'id'
            WHEN coalesce(try_cast(fields[{_LABEL_POSITION}] AS INT), -1) NOT IN (0, 1) THEN 'label' END AS reason
FROM ({_PARSED_LINES})
"""

_TYPED_COLUMNS = ", ".join(
    f"try_cast(fields[{i + 1}] AS {dtype}) AS {_COLUMN_NAMES[i]}"
    for i, dtype in enumerate(_COLUMN_TYPES)
)

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
    for name, dtype in zip(_COLUMN_NAMES, _COLUMN_TYPES)
)

ACCEPTED_ROWS_SQL = (
    f"SELECT line_id, {_TYPED_COLUMNS} FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"
)

REJECTED_LINES_SQL = f"""
SELECT line_id, file_name, reason,
       {_COLUMN_NAMES}[CASE reason WHEN 'type' THEN unfit WHEN 'id' THEN absent_id WHEN 'label' THEN {_LABEL_POSITION} END]
           AS column_name,
       line
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

COLUMN_TYPES_SQL = f"""
SELECT file_name, column_name,
       CASE WHEN count(*) FILTER ({_matches_type("field", "'bigint'")}) = count(*) THEN 'integer'
            WHEN count(*) FILTER ({_matches_type("field", "'double'")}) = count(field) THEN 'double'
            ELSE 'text' END AS inferred_type,
       count(*) AS n_rows, count(*) - count(field) AS n_missing
FROM (SELECT file_name, unnest({_COLUMN_NAMES}) AS column_name, unnest(fields) AS field FROM ({_PARSED_LINES}) WHERE well_formed)
GROUP BY file_name, column_name
"""

EXPORTED_EXTRACT_SQL = f"""
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(race, '') AS race, nullif(insurance, '') AS insurance,
                  nullif(admission_type, '') AS admission_type)
FROM (SELECT {_NAN_TO_NULL_COLUMNS} FROM feature_extract)
"""

MERGED_EXTRACT_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (received_at) FROM (SELECT {_TYPED_COLUMNS}, line_id, received_at FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1)
SELECT *, if(stay_id IN (SELECT stay_id FROM feature_extract), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT {_NAN_TO_NULL_COLUMNS}, NULL, 'kept' FROM feature_extract WHERE stay_id NOT IN (SELECT stay_id FROM winners)
"""

"""Strict parsing of CSV records stored in a string column.

Spark's CSV reader tolerates stray quotes, trims whitespace around numbers and supports only one null marker, so it
cannot report to a data partner why a line is invalid. These expressions can. They take and return SQL strings.
"""

from wardrisk.functions.sql_text import literal

# Missing-value markers written by partners' tools, matched whether quoted or unquoted.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers prevent backtracking, so matching is linear and long fields cannot overflow the stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_record(line: str, n_fields: int) -> str:
    """Return SQL that splits a record into an array of unquoted fields, mapping null markers to null.

    The result is null if the record has a stray quote or the wrong number of fields.
    """
    terminated_line = f"concat({line}, ',')"
    well_formed = f"regexp_like({terminated_line}, {literal(rf'\A(?:(?>{_FIELD}),){{{n_fields}}}+\z')})"
    raw_fields = f"""CASE WHEN NOT {well_formed} THEN NULL
        WHEN contains({line}, '"') THEN regexp_extract_all({terminated_line}, {literal(f"({_FIELD}),")}, 1)
        ELSE split({line}, ',') END"""
    null_literals = ", ".join(
        literal(variant)
        for marker in NULL_MARKERS
        for variant in (marker, f'"{marker}"')
    )
    field_value = f"""CASE WHEN field IN ({null_literals}) THEN NULL
        WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
        ELSE field END"""
    return f"transform({raw_fields}, field -> {field_value})"


def parse_field(field: str, data_type: str) -> str:
    """Return SQL that parses a field as ``data_type``, yielding null for invalid values.

    Supported types are 'string', 'int', 'bigint', 'double' (finite values only) and 'timestamp_ntz'.
    """
    if data_type == "string":
        return field
    if data_type in ("int", "bigint"):
        return f"if(regexp_like({field}, {literal(_INTEGER)}), try_cast({field} AS {data_type}), NULL)"
    if data_type == "double":
        as_double = f"try_cast({field} AS double)"
        return f"if(regexp_like({field}, {literal(_DECIMAL)}) AND abs({as_double}) < double('inf'), {as_double}, NULL)"
    if data_type == "timestamp_ntz":
        return f"try_cast({field} AS timestamp_ntz)"
    raise ValueError(f"CSV fields cannot be read as {data_type}")


def inferred_type(field: str) -> str:
    """Return a SQL aggregate that infers the narrowest type fitting all values: 'integer', 'double' or 'text'.

    As in most DataFrame libraries, an integer column with missing values is inferred as 'double'.
    """
    return f"""CASE WHEN bool_and({parse_field(field, "bigint")} IS NOT NULL) THEN 'integer'
        WHEN bool_and({field} IS NULL OR {parse_field(field, "double")} IS NOT NULL) THEN 'double'
        ELSE 'text' END"""

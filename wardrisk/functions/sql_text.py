"""Helpers for building SQL expression strings.

Projections over dozens of features are built as SQL strings because that takes one Py4J call per column, whereas
the ``Column`` API takes several per operator.
"""

import math
from collections.abc import Iterable, Sequence
from numbers import Integral


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Floats become full-precision doubles, never decimals."""
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${...} variable substitution inside the string.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            + "'"
        )
    if isinstance(value, Integral):
        return f"({int(value)})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def sum_of(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, keeping the expression shallow even with hundreds of terms."""
    if len(terms) <= 2:
        return "(" + (" + ".join(terms) or "0D") + ")"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"

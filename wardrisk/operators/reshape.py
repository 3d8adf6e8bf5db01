"""Union and unpivot helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardrisk.functions.sql_text import literal, quoted


def union_results(results: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames by column name, prepending a ``source_col`` column with each row's key in ``results``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(source_col), "*") for name, df in results.items()),
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot numeric features to long format, with ``id_cols``, ``feature`` and ``value`` (a double)."""
    names = ", ".join(map(literal, features))
    values = ", ".join(f"double({quoted(name)})" for name in features)
    exploded = df.selectExpr(
        *map(quoted, id_cols),
        f"posexplode(cast(array({values}) AS array<double>)) AS (_at, value)",
    )
    return exploded.selectExpr(
        *map(quoted, id_cols), f"string(array({names})[_at]) AS feature", "value"
    )

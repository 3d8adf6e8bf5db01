"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from wardrisk.session import apply_defaults
from wardrisk.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Deletes a query's shuffle files when it finishes. Enabled on first use, unless already set on the session.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the key used to identify and sort documents. It is never null, even if the id and text are."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared directory and clean up its upstream shuffle files.

    Operators materialize an aggregate before joining it back to its source rows. Spark then knows its size and only
    broadcasts it if it is small. Otherwise both sides are read directly from a shuffle, so Spark can split skewed keys.
    """
    conf = apply_defaults(df.sparkSession).conf
    if conf.get(SHUFFLE_CLEANUP, None) is None:
        conf.set(SHUFFLE_CLEANUP, "true")
    return materialize(df)


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus and is joined to the texts.

    The table is never broadcast, since its compressed file size is a poor estimate of its in-memory size. The join then
    uses the same plan at every scale, building a hash table from this side of each partition without sorting the texts.
    """
    return df.hint("shuffle_hash")


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add ``columns(match)`` to each row of ``df``, avoiding column name collisions.

    ``match`` is a struct of the single ``lookup_df`` row whose first column equals ``key``, or null if there is none.
    """
    key_name = unique_column_name(df, "key")
    match_name = unique_column_name(df, "match")
    match = col(match_name)
    matches = lookup_df.select(struct("*").alias(match_name))
    joined = df.withColumn(key_name, key).join(
        matches, col(key_name) == match[lookup_df.columns[0]], "left"
    )
    return joined.withColumns(columns(match)).drop(key_name, match_name)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def find_duplicate_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` also occurs at a smaller ``place``, adding the key's minimum place as ``earliest``."""
    key_stats = occurrences.groupBy(key).agg(
        F.min("place").alias("earliest"), count("*").alias("times")
    )
    duplicate_keys = store(key_stats.where("times > 1").drop("times"))
    return occurrences.join(duplicate_keys, key).where("earliest < place")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing:
        name += "_"
    return name

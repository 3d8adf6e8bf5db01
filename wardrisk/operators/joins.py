"""Preparing the sides of a join that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by the integer ``key`` for a join with a table that may be skewed on it.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    Recomputing the key hides the aggregate's existing partitioning, which forces that shuffle unless the aggregate
    is broadcast. XOR with zero is used because the optimizer would remove an addition of zero.
    """
    return aggregated_df.withColumn(key, col(key).bitwiseXOR(0))


def hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the much smaller side, so the other side is streamed without sorting.

    Each task holds one shuffle partition of ``build_df`` in memory, so it must have few rows per key. A DataFrame
    within the broadcast threshold is returned unchanged, because the hint would prevent a broadcast join.
    """
    can_broadcast = (
        estimated_bytes(build_df)
        <= build_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return build_df if can_broadcast else build_df.hint("shuffle_hash")


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses for join planning, without reading any rows."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

"""SparkSession setup and default configuration."""

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even when the join is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of stays and events, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# These must be set at session startup and only affect performance.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Reduces overhead for the many small jobs run during model fitting.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "wardrisk", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_DEFAULTS | (conf or {})
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

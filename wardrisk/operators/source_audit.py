"""Audit the hospital's source tables for duplicate, unmatched and incomplete rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    rank,
    row_number,
)

from wardrisk.functions.sql_text import any_of
from wardrisk.operators.reshape import union_results
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.sources.tables import TableSet

# The table in which each key is the primary key.
PARENT_TABLE_BY_KEY = {
    "subject_id": "patients",
    "hadm_id": "admissions",
    "stay_id": "icustays",
}

FOREIGN_KEYS = {
    "patients": (),
    "admissions": ("subject_id",),
    "icustays": ("subject_id", "hadm_id"),
    "diagnoses_icd": ("subject_id", "hadm_id"),
    "labevents": ("subject_id",),
    "chartevents": ("stay_id",),
    "outputevents": ("stay_id",),
}

# Non-key columns that a study reads.
REQUIRED_COLUMNS = {
    "patients": ("gender", "anchor_age", "anchor_year"),
    "admissions": ("race", "insurance", "admission_type"),
    "icustays": ("intime", "outtime"),
    "diagnoses_icd": ("icd_code", "icd_version"),
    "labevents": ("itemid", "charttime", "valuenum"),
    "chartevents": ("itemid", "charttime", "valuenum"),
    "outputevents": ("charttime", "value"),
}

# Rows with the same labevent_id are exact duplicates, so these columns can be pruned from duplicate detection.
IMPLIED_COLUMNS = {"labevents": ("storetime", "comments")}

# Partition columns that group related rows: an admission's diagnosis codes, a laboratory panel or a set of vital signs.
DEDUP_PARTITION_COLUMNS = {
    "diagnoses_icd": ("subject_id", "hadm_id"),
    "labevents": ("subject_id", "charttime"),
    "chartevents": ("stay_id", "charttime"),
}

# Placed right after the partition columns so that adjacent rows share long byte runs, improving shuffle compression.
COLUMN_ORDER = ("storetime", "icd_version", "valuenum", "itemid")

# A shuffle is skewed if a partition's row count exceeds both MAX_SKEW times the mean and FEW_ROWS.
MAX_SKEW = 1.2
FEW_ROWS = 100_000

# Sketch sizes for the item profile: quantile rank error within 0.05%, distinct count error of about 0.8%.
QUANTILE_ACCURACY = 2_000
DISTINCT_SKETCH_BITS = 14


def audit_tables(tables: TableSet) -> DataFrame:
    """Return n_rows, n_repeats, n_unmatched and n_incomplete per table_name."""
    return union_results(
        {name: _audit_table(tables, name) for name in FOREIGN_KEYS}, "table_name"
    )


def profile_items(tables: TableSet) -> DataFrame:
    """Compute the exact count and range, and approximate distinct entities and percentiles, per event table and item.

    Uses a single scan and mergeable sketches of bounded size, so a very frequent item does not cause skew.
    """
    events = {
        source: table.in_common_form(tables[source]).select(
            col(table.owner).alias("entity"), "itemid", "value"
        )
        for source, table in EVENT_TABLES.items()
    }
    profile = (
        union_results(events, "source")
        .dropna(subset=["itemid", "value"])
        .groupBy("source", "itemid")
        .agg(
            count("*").alias("n_values"),
            hll_sketch_estimate(hll_sketch_agg("entity", DISTINCT_SKETCH_BITS)).alias(
                "n_entities"
            ),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.01, 0.5, 0.99], QUANTILE_ACCURACY).alias(
                "percentiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    percentiles = [
        col("percentiles")[index].alias(name)
        for index, name in enumerate(["p01", "p50", "p99"])
    ]
    return profile.select(
        "source",
        "itemid",
        "n_values",
        "n_entities",
        "min_value",
        *percentiles,
        "max_value",
    )


def _audit_table(tables: TableSet, name: str) -> DataFrame:
    """Audit one table, counting duplicates and aggregating by foreign key before joining to the parent tables."""
    df = tables[name].drop(*IMPLIED_COLUMNS.get(name, ()))
    foreign_keys = FOREIGN_KEYS[name]
    is_incomplete = any_of(f"{column} IS NULL" for column in REQUIRED_COLUMNS[name])
    partition_cols = DEDUP_PARTITION_COLUMNS.get(name)
    duplicate_counts = (
        _flag_duplicates(df, partition_cols)
        if partition_cols and _is_evenly_partitioned(df, partition_cols)
        else _aggregate_duplicates(df)
    )
    by_parent = duplicate_counts.groupBy(*foreign_keys).agg(
        expr("sum(copies) AS n_rows"),
        expr("sum(repeats) AS n_repeats"),
        expr(f"sum(if({is_incomplete}, copies, 0)) AS n_incomplete"),
    )
    for key in foreign_keys:
        by_parent = by_parent.join(
            tables[PARENT_TABLE_BY_KEY[key]].selectExpr(key, f"true AS has_{key}"),
            key,
            "left",
        )
    is_unmatched = any_of(f"has_{key} IS NULL" for key in foreign_keys)
    counts = by_parent.selectExpr(
        "n_rows",
        "n_repeats",
        f"if({is_unmatched}, n_rows, 0) AS n_unmatched",
        "n_incomplete",
    )
    return counts.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in counts.columns)
    )


def _flag_duplicates(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add ``copies`` (always 1) and ``repeats`` (1 if the row duplicates an earlier row in its window partition).

    Rows with the same partition key are adjacent in the shuffle, so their shared values compress well. They are also
    co-located in one task, which leaves fewer rows for the aggregation by foreign key.
    """
    leading_cols = [name for name in COLUMN_ORDER if name in df.columns]
    sort_cols = [*leading_cols, *df.drop(*partition_cols, *leading_cols).columns]
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    is_duplicate = row_number().over(window) > rank().over(window)
    return df.select(*partition_cols, *sort_cols).withColumns(
        {"copies": lit(1), "repeats": is_duplicate.cast("int")}
    )


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with ``copies`` and ``repeats`` counts. This shuffles more data but is immune to skew."""
    return df.groupBy(*df.columns).agg(
        expr("count(*) AS copies"), expr("count(*) - 1 AS repeats")
    )


def _is_evenly_partitioned(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Check that shuffling by ``partition_cols`` causes no skew, e.g. from a stuck timestamp or mass duplicates."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_sizes = df.groupBy(
        pmod(F.hash(*partition_cols), lit(n_partitions))
    ).count()
    max_size, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return not total_rows or max_size <= max(
        MAX_SKEW * total_rows / n_partitions, FEW_ROWS
    )

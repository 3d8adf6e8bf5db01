"""Running totals, ranks and exact quantiles within groups that may be too large for one task.

A window partitioned by a low-cardinality key, such as model or outcome class, sends most of a table to one task. To
avoid this skew, rows are first range-partitioned into balanced, contiguous ranges. Window functions run within each
range, and a summary with one row per group and range supplies the values they need from other ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wardrisk.workspace import materialize

RANGE_ID_COLUMN = "_range"


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows, grouped on ``by`` and in ascending ``order`` within each group.

    Null keys form their own group. Rows that tie on ``order`` land in the same range, so pre-aggregate frequent ties
    into one weighted row. Operations read columns from ``stored``, the most recently materialized rows, and add their
    output columns to ``ranged``.
    """

    stored: DataFrame
    ranged: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        # Range bounds are sampled, so materialize the result to give every later step the same range assignment.
        stored = materialize(
            df.repartitionByRange(*by, *order).withColumn(
                RANGE_ID_COLUMN, spark_partition_id()
            )
        )
        return cls(stored, stored, tuple(by), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(RANGE_ID_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows and materialize the result, so later steps do not recompute earlier ones."""
        stored = materialize(self.ranged.where(condition))
        return replace(self, stored=stored, ranged=stored)

    def accumulate(self, *columns: str) -> OrderedGroups:
        """Add ``running_<column>``, the inclusive cumulative sum, and ``total_<column>``, the group total."""
        cross_range_window = Window.partitionBy(*self.by).orderBy(RANGE_ID_COLUMN)
        group_window = cross_range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_sums = self.stored.groupBy(*self.by, RANGE_ID_COLUMN).agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        range_offsets = range_sums.select(
            *self.by,
            RANGE_ID_COLUMN,
            *(
                (F.sum(name).over(cross_range_window) - col(name)).alias(
                    f"running_{name}"
                )
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
        running_window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
            for name in columns
        }
        return replace(
            self, ranged=self._attach(range_offsets).withColumns(running_sums)
        )

    def lead(self, *columns: str) -> OrderedGroups:
        """Add ``next_<column>``, the value from the next row in the group. The columns must not contain nulls."""
        cross_range_window = Window.partitionBy(*self.by).orderBy(RANGE_ID_COLUMN)
        first_values = self.stored.groupBy(*self.by, RANGE_ID_COLUMN).agg(
            *(min_by(name, struct(*self.order)).alias(name) for name in columns)
        )
        next_range_values = first_values.select(
            *self.by,
            RANGE_ID_COLUMN,
            *(
                F.lead(name).over(cross_range_window).alias(f"next_{name}")
                for name in columns
            ),
        )
        next_values = {
            f"next_{name}": coalesce(
                F.lead(name).over(self._within_range()), col(f"next_{name}")
            )
            for name in columns
        }
        return replace(
            self, ranged=self._attach(next_range_values).withColumns(next_values)
        )

    def _within_range(self):
        return Window.partitionBy(*self.by, RANGE_ID_COLUMN).orderBy(*self.order)

    def _attach(self, summary: DataFrame) -> DataFrame:
        key_aliases = {name: f"_summary_{name}" for name in (*self.by, RANGE_ID_COLUMN)}
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        return self.ranged.join(
            summary.withColumnsRenamed(key_aliases), join_conditions
        ).drop(*key_aliases.values())


def add_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 0-based row number within each group. ``order`` must be unique within a group."""
    numbered = (
        OrderedGroups.of(df.withColumn("row", lit(1)), by, order).accumulate("row").rows
    )
    return numbered.withColumn(output_col, col("running_row") - 1).drop(
        "row", "running_row", "total_row"
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each named quantile per group with non-null values, interpolating linearly at ``q * (n - 1)``."""
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
    )
    ranked = OrderedGroups.of(value_counts, by, [value_col]).accumulate("rows").rows

    def value_at(index: Column) -> Column:
        contains_index = (col("running_rows") - col("rows") <= index) & (
            index < col("running_rows")
        )
        return F.max(when(contains_index, col(value_col)))

    def quantile(q: float) -> Column:
        position = (col("total_rows") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*by).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )

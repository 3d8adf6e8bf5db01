"""Aggregate event histories into features.

Each event table is scanned once, filtered to the required items, and aggregated to one row per stay before any
further join. All four statistics support map-side partial aggregation, so even a skewed stay with a third of the
events shuffles only one row per task. Missing values are skipped; all other values count, including duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    isnan,
    lit,
    try_divide,
)

from wardrisk.functions.sql_text import literal, quoted
from wardrisk.functions.times import elapsed_micros, to_micros
from wardrisk.operators.reshape import union_results
from wardrisk.operators.temporal import Aggregate, window_join
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.sources.tables import TableSet
from wardrisk.studies.definition import Measurement, TimeWindow


def join_stay_events(
    stays: DataFrame, tables: TableSet, source: str, window: TimeWindow
) -> DataFrame:
    """Join ``stays`` to the source table's events within the window, adding itemid, charttime and value."""
    table = EVENT_TABLES[source]
    return window_join(stays, table.in_common_form(tables[source]), table.owner, window)


def add_measurements(
    stays: DataFrame,
    tables: TableSet,
    measurements: Sequence[Measurement],
    window: TimeWindow,
    cutoff_col: str | None = None,
) -> DataFrame:
    """Add one column per measurement to ``stays``, null if it has no values in the window.

    ``cutoff_col`` names a timestamp column of ``stays``. Events at or after the cutoff are excluded, unless it is null.
    """
    anchors = stays.select(
        "subject_id", "stay_id", "intime", *([cutoff_col] if cutoff_col else [])
    )
    features = stays
    for events, source_measurements in _events_by_source(
        anchors, tables, measurements, window
    ):
        if cutoff_col:
            events = events.where(
                col(cutoff_col).isNull() | (col("charttime") < col(cutoff_col))
            )
        features = features.join(
            events.groupBy("stay_id").agg(*measurement_aggregates(source_measurements)),
            "stay_id",
            "left",
        )
    return features.select(
        *map(
            quoted,
            [*stays.columns, *(measurement.name for measurement in measurements)],
        )
    )


def summarize_events(
    stays: DataFrame,
    tables: TableSet,
    measurements: Sequence[Measurement],
    window: TimeWindow,
) -> DataFrame:
    """Compute n_values and the measurements per stay with values. All must come from one table or stream."""
    ((events, _),) = _events_by_source(stays, tables, measurements, window)
    return events.groupBy("stay_id").agg(
        count("*").alias("n_values"), *measurement_aggregates(measurements)
    )


def daily_measurements(
    stays: DataFrame, tables: TableSet, measurements: Sequence[Measurement], days: int
) -> DataFrame:
    """Aggregate measurements by stay day, in long format: (stay_id, stay_day, feature, value, n_values).

    Rows without values are omitted. An event exactly on a day boundary counts towards both days.
    """
    day_micros = to_micros(24)
    stay_days_sql = f"explode(sequence(int((_elapsed - 1) div {day_micros}), int(least(_elapsed div {day_micros}, {days - 1}))))"
    results = []
    for events, source_measurements in _events_by_source(
        stays, tables, measurements, TimeWindow(0, 24 * days)
    ):
        with_elapsed = events.withColumn(
            "_elapsed", elapsed_micros(col("intime"), col("charttime"))
        )
        structs_sql = ", ".join(
            f"named_struct('feature', {literal(m.name)}, 'value', {m.statistic}({_measurement_value_sql(m)}), "
            f"'n_values', count({_measurement_value_sql(m)}))"
            for m in source_measurements
        )
        by_day = with_elapsed.withColumn("stay_day", F.expr(stay_days_sql)).groupBy(
            "stay_id", "stay_day"
        )
        results.append(
            by_day.agg(F.expr(f"array({structs_sql}) AS cells")).select(
                "stay_id", "stay_day", inline("cells")
            )
        )
    return reduce(DataFrame.unionByName, results).where("n_values > 0")


def item_coverage(
    stays: DataFrame, tables: TableSet, window: TimeWindow, max_missing_rate: float
) -> DataFrame:
    """Compute the value count and missing rate across stays for each source and item with values in the window."""
    events = {
        source: join_stay_events(stays, tables, source, window)
        .where(_has_value())
        .select("stay_id", "itemid")
        for source in EVENT_TABLES
    }
    by_item = (
        union_results(events, "source")
        .where(col("itemid").isNotNull())
        .groupBy("source", "itemid")
        .agg(count("*").alias("n_values"), count_distinct("stay_id").alias("n_stays"))
    )
    total_stays = lit(stays.count())
    missing_rate = try_divide(total_stays - col("n_stays"), total_stays)
    return by_item.withColumns(
        {"missing_rate": missing_rate, "usable": missing_rate <= max_missing_rate}
    )


def measurement_aggregates(measurements: Sequence[Measurement]) -> list[Column]:
    """Build one conditional aggregate per measurement, which pivots the events in a single shuffle."""
    return [
        F.expr(f"{m.statistic}({_measurement_value_sql(m)}) AS {quoted(m.name)}")
        for m in measurements
    ]


def partial_aggregates(measurements: Sequence[Measurement]) -> dict[str, Aggregate]:
    """Build partial aggregates that can be merged across batches or time. A mean is tracked as a sum and a count."""
    aggregates = {}
    for i, m in enumerate(measurements):
        values = F.expr(_measurement_value_sql(m))
        aggregates[f"part_{i}"] = Aggregate(
            "sum" if m.statistic == "mean" else m.statistic, values
        )
        if m.statistic == "mean":
            aggregates[f"count_{i}"] = Aggregate(
                "sum", values.isNotNull().cast("bigint")
            )
    return aggregates


def finalize_aggregates(measurements: Sequence[Measurement]) -> list[Column]:
    """Build the final measurement columns from the columns defined by ``partial_aggregates``."""
    value_exprs = (
        f"try_divide(part_{i}, count_{i})" if m.statistic == "mean" else f"part_{i}"
        for i, m in enumerate(measurements)
    )
    return [F.expr(expr).alias(m.name) for expr, m in zip(value_exprs, measurements)]


def filter_relevant_events(
    events: DataFrame, measurements: Sequence[Measurement]
) -> DataFrame:
    """Keep the events that have a value for any of the measurements. The itemid filter is pushed down to the scan."""
    if all(measurement.items for measurement in measurements):
        events = events.where(
            _item_filter_sql(
                sorted(
                    {item for measurement in measurements for item in measurement.items}
                )
            )
        )
    return events.where(_has_value())


def _measurement_value_sql(measurement: Measurement) -> str:
    return (
        f"if({_item_filter_sql(measurement.items)}, value, NULL)"
        if measurement.items
        else "value"
    )


def _item_filter_sql(items: Sequence[int]) -> str:
    return f"itemid IN ({', '.join(map(literal, items))})"


def _has_value() -> Column:
    return col("value").isNotNull() & ~isnan("value")


def _events_by_source(
    stays: DataFrame,
    tables: TableSet,
    measurements: Sequence[Measurement],
    window: TimeWindow,
) -> Iterator[tuple[DataFrame, list[Measurement]]]:
    """Yield (relevant events, measurements) for each event table that the measurements use."""
    for source in EVENT_TABLES:
        source_measurements = [
            measurement for measurement in measurements if measurement.source == source
        ]
        if source_measurements:
            yield filter_relevant_events(
                join_stay_events(stays, tables, source, window), source_measurements
            ), source_measurements

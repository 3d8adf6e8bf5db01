"""Point-in-time snapshots of a stay at regular landmarks, using only the data available at each one.

An event is usable once it has been both charted and stored, until it leaves the lookback window, so it maps to a range
of snapshots. Events that map to none of their stay's snapshots are dropped at the join. The rest are pre-aggregated
before being exploded to snapshots, so even a monitor that writes every second shuffles only a few rows per task, and
the exploded values are plain numbers that can be aggregated without sorting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wardrisk.functions.numbers import indicator
from wardrisk.functions.sql_text import quoted
from wardrisk.functions.times import elapsed_micros, period_index, shift_time, to_micros
from wardrisk.operators.joins import hint_hash_join
from wardrisk.operators.measurements import filter_relevant_events
from wardrisk.operators.temporal import window_join
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.sources.tables import TableSet
from wardrisk.studies.definition import Measurement, TimeWindow


@dataclass(frozen=True)
class Landmarks:
    """Schedule of snapshots every ``step_hours`` after a stay starts, with a lookback window and prediction horizon."""

    step_hours: float = 6
    n_steps: int = 20
    lookback_hours: float = 24
    horizon_hours: float = 48

    def __post_init__(self) -> None:
        if (
            self.step_hours <= 0
            or self.n_steps < 1
            or min(self.lookback_hours, self.horizon_hours) < 0
        ):
            raise ValueError(
                "there must be a step of some length, and neither window can be negative"
            )


def build_snapshots(
    stays: DataFrame,
    tables: TableSet,
    measurements: Sequence[Measurement],
    landmarks: Landmarks = Landmarks(),
) -> DataFrame:
    """Build one row per stay and landmark before outtime and any ``onset_time``.

    Each row has stay_id, as_of, label and one column per measurement. The label is 1 if onset falls within the
    horizon. A sum measurement keeps its name and totals all usable values. Any other measurement becomes
    ``<name>_last``, the value with the latest charttime; ties are broken by latest storetime, then highest value.
    """
    step_interval = expr(f"INTERVAL {to_micros(landmarks.step_hours)} MICROSECONDS")
    at_risk = _stays_at_risk(stays, landmarks)
    steps = at_risk.withColumn("step", explode(sequence(lit(1), "last_step")))
    as_of = col("intime") + step_interval * col("step")
    in_horizon = col("onset_time") <= shift_time(as_of, landmarks.horizon_hours)
    snapshots = steps.select(
        "stay_id", "step", as_of.alias("as_of"), indicator(in_horizon).alias("label")
    )
    for source in EVENT_TABLES:
        sum_measurements = [
            m for m in measurements if m.source == source and m.statistic == "sum"
        ]
        latest_measurements = [
            m for m in measurements if m.source == source and m.statistic != "sum"
        ]
        for wanted, aggregate_fn in (
            (sum_measurements, _sum_values_per_step),
            (latest_measurements, _latest_values),
        ):
            if wanted:
                usable = _usable_events(at_risk, tables, source, wanted, landmarks)
                snapshots = snapshots.join(
                    aggregate_fn(usable, wanted), ["stay_id", "step"], "left"
                )
    return snapshots.select(
        "stay_id",
        "as_of",
        "label",
        *(quoted(snapshot_column_name(m)) for m in measurements),
    )


def snapshot_column_name(measurement: Measurement) -> str:
    if measurement.statistic == "sum":
        return measurement.name
    return f"{measurement.name.removesuffix(f'_{measurement.statistic}')}_last"


def _stays_at_risk(stays: DataFrame, landmarks: Landmarks) -> DataFrame:
    """Return the stays that have snapshots, with the ``last_step`` strictly before outtime and any onset."""
    follow_up_micros = elapsed_micros(col("intime"), least("outtime", "onset_time"))
    n_steps = period_index(follow_up_micros - 1, lit(to_micros(landmarks.step_hours)))
    at_risk = stays.where(col("outtime").isNotNull() & (n_steps >= 1))
    return at_risk.withColumn(
        "last_step", least(n_steps, lit(landmarks.n_steps)).cast("int")
    )


def _usable_events(
    stays: DataFrame,
    tables: TableSet,
    source: str,
    wanted: Sequence[Measurement],
    landmarks: Landmarks,
) -> DataFrame:
    """Return the events usable by at least one snapshot, with the ``first`` and ``last`` step that can use each."""
    table = EVENT_TABLES[source]
    step_micros = lit(to_micros(landmarks.step_hours))
    events = tables[source].select(
        table.owner, "itemid", "charttime", "storetime", col(table.value).alias("value")
    )
    window = TimeWindow(
        landmarks.step_hours - landmarks.lookback_hours,
        landmarks.step_hours * landmarks.n_steps,
    )
    stored_events = filter_relevant_events(events, wanted).where(
        "storetime IS NOT NULL"
    )
    anchors = hint_hash_join(
        stays.select("subject_id", "stay_id", "intime", "last_step")
    )
    window_events = window_join(anchors, stored_events, table.owner, window)

    available_micros = elapsed_micros(col("intime"), greatest("charttime", "storetime"))
    expiry_micros = elapsed_micros(col("intime"), col("charttime")) + to_micros(
        landmarks.lookback_hours
    )
    first = greatest(-period_index(-available_micros, step_micros), lit(1))
    last = least(period_index(expiry_micros, step_micros), "last_step")
    return window_events.withColumns({"first": first, "last": last}).where(
        "first <= last"
    )


def _sum_values_per_step(usable: DataFrame, wanted: Sequence[Measurement]) -> DataFrame:
    """Sum each measurement's usable values per stay_id and step."""
    step_ranges = usable.groupBy("stay_id", "itemid", "first", "last").agg(
        F.sum("value").alias("value")
    )
    agg_exprs = (
        F.sum(when(_matches_measurement(m), col("value"))).alias(
            snapshot_column_name(m)
        )
        for m in wanted
    )
    return _explode_steps(step_ranges).groupBy("stay_id", "step").agg(*agg_exprs)


def _latest_values(usable: DataFrame, wanted: Sequence[Measurement]) -> DataFrame:
    """Return each measurement's latest usable value per stay_id and step.

    The latest available event is also the last to expire. The running maximum, ordered by first usable step, is
    therefore valid until more events arrive or it expires, which yields at most one value per step.
    """
    latest_by_item = usable.groupBy("stay_id", "itemid", "first").agg(
        F.max(struct("charttime", "storetime", "value")).alias("latest"),
        F.max("last").alias("last"),
    )
    measurement_indices = array_compact(
        array(*(when(_matches_measurement(m), i) for i, m in enumerate(wanted)))
    )
    # Each stay now has at most one row per item and step. One shuffle by stay_id covers both the window and the pivot.
    by_stay = latest_by_item.repartition("stay_id").withColumn(
        "measurement", explode(measurement_indices)
    )
    window = Window.partitionBy("stay_id", "measurement").orderBy("first")
    valid_until = least(
        F.max("last").over(window), lead("first").over(window) - 1
    ).alias("last")
    step_ranges = by_stay.select(
        "stay_id",
        "measurement",
        "first",
        valid_until,
        F.max("latest").over(window).alias("latest"),
    )
    agg_exprs = (
        F.max(when(col("measurement") == i, col("latest.value"))).alias(
            snapshot_column_name(m)
        )
        for i, m in enumerate(wanted)
    )
    return _explode_steps(step_ranges).groupBy("stay_id", "step").agg(*agg_exprs)


def _explode_steps(step_ranges: DataFrame) -> DataFrame:
    return step_ranges.where("first <= last").withColumn(
        "step", expr("explode(sequence(int(first), int(last)))")
    )


def _matches_measurement(measurement: Measurement) -> Column:
    return col("itemid").isin(*measurement.items) if measurement.items else lit(True)

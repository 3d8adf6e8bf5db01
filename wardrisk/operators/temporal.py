"""Range joins between events and time windows, and rolling window aggregations."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from wardrisk.functions.sql_text import quoted
from wardrisk.functions.times import (
    epoch_micros,
    period_index,
    shift_time,
    to_micros,
    within_window,
)
from wardrisk.operators.joins import prepare_for_skew_join
from wardrisk.studies.definition import TimeWindow
from wardrisk.workspace import materialize

# Skew handling: if any key has more points than this, each rolling window bucket is split into this many slices.
MAX_POINTS_PER_TASK = 100_000
SLICES_PER_PERIOD = 4_096

# Number of position bits resolved by each iteration of the hierarchical search.
SEARCH_BITS = 8


class Aggregate(NamedTuple):
    """A 'min', 'max' or 'sum' aggregation. Nulls are ignored; the result is null if there are no non-null values."""

    statistic: str
    value: Column

    def of(self, values: Column | str) -> Column:
        return {"min": F.min, "max": F.max, "sum": F.sum}[self.statistic](values)

    def of_both(self, first: Column, second: Column) -> Column:
        if self.statistic == "sum":
            return coalesce(first + second, first, second)
        return (
            least(first, second) if self.statistic == "min" else greatest(first, second)
        )


def time_bucket(time: Column, window: TimeWindow) -> Column:
    """Return the bucket index of ``time``. The bucket size is the window length, with a minimum of one hour."""
    return period_index(epoch_micros(time), lit(to_micros(max(window.hours, 1))))


def overlapping_time_buckets(anchor: Column, window: TimeWindow) -> Column:
    """Return the indices of the one or two buckets that overlap the window around ``anchor``."""
    bounds = (
        shift_time(anchor, hours) for hours in (window.start_hours, window.end_hours)
    )
    return sequence(*(time_bucket(bound, window) for bound in bounds))


def window_join(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    window: TimeWindow,
    anchor_time: str = "intime",
    event_time: str = "charttime",
) -> DataFrame:
    """Join each anchor to the events with the same ``key`` that fall within its time window, bounds inclusive.

    Timestamps are bucketed by the window length, so a window overlaps at most two buckets, and the bucket is added
    to the join key. Each event is therefore compared only with nearby anchors, and long histories are distributed
    across tasks. Adaptive query execution handles any remaining skew within a bucket. Null timestamps never match.
    """
    bucketed_anchors = anchors.withColumn(
        "_period", explode(overlapping_time_buckets(col(anchor_time), window))
    )
    bucketed_events = events.withColumn("_period", time_bucket(col(event_time), window))
    in_window = within_window(col(event_time), col(anchor_time), window)
    return (
        bucketed_events.join(bucketed_anchors, [key, "_period"])
        .where(in_window)
        .drop("_period")
    )


def aggregate_in_window(
    anchors: DataFrame,
    points: DataFrame,
    key: str,
    window: TimeWindow,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add aggregates of each anchor's points, matched by ``key``, in the window around ``intime``, without a range join.

    Each window's end time is inserted into the key's timeline, and the rolling aggregates are looked up at that time.
    The cost is linear regardless of how many windows overlap, but all points are sorted, so ``window_join`` is
    cheaper when there is little overlap.
    """
    window_ends = anchors.withColumn(
        "charttime", shift_time(col("intime"), window.end_hours)
    )
    timeline = points.join(
        window_ends.select(key, "charttime").dropna().distinct(),
        [key, "charttime"],
        "full",
    )
    rolling = add_rolling_aggregates(
        timeline,
        [key],
        epoch_micros(col("charttime")),
        lit(to_micros(window.hours)),
        aggregates,
    )
    joined = window_ends.join(
        rolling.select(key, "charttime", *map(quoted, aggregates)),
        [key, "charttime"],
        "left",
    )
    return joined.select(*map(quoted, [*anchors.columns, *aggregates]))


def find_first_match(
    searches: DataFrame,
    points: DataFrame,
    key: str,
    predicate: Callable[[Column], Column],
    max_span: int,
) -> DataFrame:
    """Return the ``searches`` that have a match, adding ``found``: the first matching position from ``start`` to ``end``.

    ``points`` contains ``key``, ``position`` and ``value``. ``predicate`` must be monotonic: if it holds for a value, it
    must hold for all higher values. Search rows must be distinct, and no search range may exceed ``max_span``.

    To avoid a range join, positions are grouped into progressively finer buckets that store their maximum value, and
    each search descends into the first matching bucket. If that bucket contains ``start``, its maximum may lie before
    the search range, so the next matching bucket is searched as well.
    """

    def bucket_index(position_col: str, bits: int) -> Column:
        return shiftright(col(position_col), bits)

    bits = max(max_span.bit_length(), 1)
    candidates = searches.withColumn(
        "_cell",
        explode(sequence(bucket_index("start", bits), bucket_index("end", bits))),
    )
    while bits:
        child_bits = max(bits - SEARCH_BITS, 0)
        children = points.groupBy(
            key, bucket_index("position", child_bits).alias("part")
        ).agg(F.max("value").alias("value"))
        sorted_children = sort_array(collect_list(struct("part", "value"))).alias(
            "_parts"
        )
        buckets = children.groupBy(
            key, bucket_index("part", bits - child_bits).alias("_cell")
        ).agg(sorted_children)
        first, last = bucket_index("start", child_bits), bucket_index("end", child_bits)
        matches = F.filter(
            "_parts",
            lambda child: child["part"].between(first, last)
            & predicate(child["value"]),
        )["part"]
        joined = candidates.join(
            prepare_for_skew_join(buckets, key), [key, "_cell"]
        ).withColumn("_parts", matches)
        next_buckets = F.slice(
            "_parts", 1, when(get("_parts", 0) == first, 2).otherwise(1)
        )
        candidates, bits = (
            joined.withColumn("_cell", explode(next_buckets)).drop("_parts"),
            child_bits,
        )
    return candidates.groupBy(*map(quoted, searches.columns)).agg(
        F.min("_cell").alias("found")
    )


def add_rolling_min(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    span_micros: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the minimum ``value`` per key over the trailing ``span_micros``, including the current point."""
    return add_rolling_aggregates(
        points,
        keys,
        epoch_micros(col(time)),
        span_micros,
        {name: Aggregate("min", value)},
    )


def add_rolling_aggregates(
    points: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: Column,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add the named rolling aggregates per key over the inclusive range from ``position - span`` to ``position``.

    ``points`` must have one row per key and integer position; pre-aggregate readings that share a position.

    A sliding window frame would process a key's entire history in one task and rescan the frame for every row.
    Instead, positions are split into window-sized buckets (van Herk, 1992), and each point is replicated to where it
    enters the window and where it exits. A window combines the points that entered earlier in its bucket with those
    that exit later in it. Both are running aggregates, so the cost is linear.
    """
    points = materialize(points)
    has_hot_keys = (
        not points.groupBy(*keys)
        .count()
        .where(col("count") > MAX_POINTS_PER_TASK)
        .isEmpty()
    )
    bucketed = _replicate_to_buckets(points, position, span)
    bucket_keys = [*keys, "_period"]
    entry_exit_values = {
        name: (
            when(~col("_leaves"), aggregate.value),
            when(col("_leaves"), aggregate.value),
        )
        for name, aggregate in aggregates.items()
    }
    if has_hot_keys:
        aggregated = _aggregate_by_slice(
            bucketed, bucket_keys, span, aggregates, entry_exit_values
        )
    else:
        aggregated = bucketed.withColumns(
            _running_aggregates(
                Window.partitionBy(*bucket_keys),
                "_offset",
                aggregates,
                entry_exit_values,
            )
        )
    return aggregated.where(~col("_leaves")).drop("_leaves", "_period", "_offset")


def _replicate_to_buckets(
    points: DataFrame, position: Column, span: Column
) -> DataFrame:
    """Emit entry and exit rows per point. A point at offset 0 is only in its own bucket's windows, so it has no exit row."""
    bucket_size = span + 1
    replicated = points.withColumn("_leaves", explode(lit([False, True])))
    replica_position = when(col("_leaves"), position + span).otherwise(position)
    bucketed = replicated.withColumns(
        {
            "_period": period_index(replica_position, bucket_size),
            "_offset": pmod(replica_position, bucket_size),
        }
    )
    return bucketed.where(~col("_leaves") | (col("_offset") < span))


def _running_aggregates(
    window_spec: WindowSpec,
    order: str,
    aggregates: Mapping[str, Aggregate],
    entry_exit_values: Mapping[str, tuple[Column, Column]],
) -> dict[str, Column]:
    """For each aggregate, combine the prefix aggregate of the entry values with the suffix aggregate of the exit values."""
    return {
        name: aggregate.of_both(
            aggregate.of(entry_exit_values[name][0]).over(
                window_spec.orderBy(asc(order))
            ),
            aggregate.of(entry_exit_values[name][1]).over(
                window_spec.orderBy(desc(order))
            ),
        )
        for name, aggregate in aggregates.items()
    }


def _aggregate_by_slice(
    bucketed: DataFrame,
    bucket_keys: Sequence[str],
    span: Column,
    aggregates: Mapping[str, Aggregate],
    entry_exit_values: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Compute running aggregates within each slice of a bucket, then merge in the other slices' partial aggregates."""
    sliced = bucketed.withColumn(
        "_slice", call_function("div", "_offset", ceil((span + 1) / SLICES_PER_PERIOD))
    )
    slice_keys = [*bucket_keys, "_slice"]
    partial_cols = {name: f"_slices_{i}" for i, name in enumerate(aggregates)}

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(
            array(*map(aggregate.of, entry_exit_values[name])).alias(partial_cols[name])
            for name, aggregate in aggregates.items()
        )
    )
    cross_slice_window = Window.partitionBy(*bucket_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    entry_exit_totals = {
        name: (col(column)[0], col(column)[1]) for name, column in partial_cols.items()
    }
    cross_slice_aggs = _running_aggregates(
        cross_slice_window, "_slice", aggregates, entry_exit_totals
    )
    cross_slice_totals = slice_totals.select(
        *slice_keys,
        *(
            cross_slice_aggs[name].alias(column)
            for name, column in partial_cols.items()
        ),
    )

    in_slice_aggs = _running_aggregates(
        Window.partitionBy(*slice_keys), "_offset", aggregates, entry_exit_values
    )
    merged_aggs = {
        name: aggregate.of_both(in_slice_aggs[name], col(partial_cols[name]))
        for name, aggregate in aggregates.items()
    }
    return (
        sliced.join(cross_slice_totals, slice_keys)
        .withColumns(merged_aggs)
        .drop("_slice", *partial_cols.values())
    )

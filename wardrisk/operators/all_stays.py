"""Skew-tolerant computation of labels and laboratory features for all stays in a hospital.

In a cohort, each reading matches one stay. Across a hospital, a patient can have any number of stays close together,
for example when unidentified patients share a placeholder ID, and joining each stay to every nearby reading would take
quadratic time. Stays of these skewed patients get the same results from sliding-window aggregates and searches over the
patient's timeline, which avoid the pairwise join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, lit

from wardrisk.functions.numbers import indicator
from wardrisk.functions.sql_text import quoted
from wardrisk.functions.times import epoch_micros, to_micros
from wardrisk.operators.measurements import (
    add_measurements,
    finalize_aggregates,
    partial_aggregates,
    filter_relevant_events,
)
from wardrisk.operators.outcome import (
    find_onsets,
    label_stays,
    meets_ratio_threshold,
    aggregate_readings_by_time,
    meets_rise_threshold,
    valid_readings,
)
from wardrisk.operators.temporal import (
    Aggregate,
    aggregate_in_window,
    find_first_match,
    time_bucket,
)
from wardrisk.sources.events import EVENT_TABLES
from wardrisk.studies.definition import Measurement, OutcomeRule, TimeWindow
from wardrisk.workspace import materialize

# A patient is treated as a skewed key if more than this many stays start in one window-sized time bucket.
MAX_PAIRED_STAYS = 16

# Computes one row per stay from the stays and the laboratory table.
type StayJob = Callable[[DataFrame, DataFrame], DataFrame]


def label_any_stays(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Return the same result as ``label_stays``, with skew handling."""
    return _dispatch_by_skew(
        stays,
        labs,
        rule.whole_window,
        paired=lambda stays_df, labs_df: label_stays(stays_df, labs_df, rule),
        unpaired=lambda stays_df, labs_df: _label_along_timeline(
            stays_df, labs_df, rule
        ),
    )


def find_any_onsets(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Return stay_id, subject_id, onset_time, baseline and peak as ``find_onsets`` does, with skew handling."""
    columns = ("stay_id", "subject_id", "onset_time", rule.baseline, "peak")
    return _dispatch_by_skew(
        stays,
        labs,
        rule.whole_window,
        paired=lambda stays_df, labs_df: find_onsets(stays_df, labs_df, rule).select(
            *columns
        ),
        unpaired=lambda stays_df, labs_df: _follow_along_timeline(
            stays_df, labs_df, rule
        ).select(*columns),
    ).dropna(subset=["onset_time"])


def measure_any_stays(
    stays: DataFrame,
    labs: DataFrame,
    measurements: Sequence[Measurement],
    window: TimeWindow,
) -> DataFrame:
    """Return the same result as ``add_measurements`` for laboratory measurements, with skew handling."""
    return _dispatch_by_skew(
        stays,
        labs,
        window,
        paired=lambda stays_df, labs_df: add_measurements(
            stays_df, {"labevents": labs_df}, measurements, window
        ),
        unpaired=lambda stays_df, labs_df: _measure_along_timeline(
            stays_df, labs_df, measurements, window
        ),
    )


def _dispatch_by_skew(
    stays: DataFrame,
    labs: DataFrame,
    window: TimeWindow,
    paired: StayJob,
    unpaired: StayJob,
) -> DataFrame:
    stay_counts = (
        stays.dropna(subset=["intime"])
        .groupBy("subject_id", time_bucket(col("intime"), window))
        .count()
    )
    skewed_keys = stay_counts.where(col("count") > MAX_PAIRED_STAYS).select(
        "subject_id"
    )
    if skewed_keys.isEmpty():
        return paired(stays, labs)
    skewed_patients = materialize(skewed_keys.distinct())

    def join_skewed(df: DataFrame, how: str) -> DataFrame:
        return df.join(skewed_patients, "subject_id", how).select(
            *map(quoted, df.columns)
        )

    unskewed = paired(materialize(join_skewed(stays, "left_anti")), labs)
    return unskewed.unionByName(
        unpaired(
            materialize(join_skewed(stays, "left_semi")), join_skewed(labs, "left_semi")
        )
    )


def _measure_along_timeline(
    stays: DataFrame,
    labs: DataFrame,
    measurements: Sequence[Measurement],
    window: TimeWindow,
) -> DataFrame:
    partial_aggs = partial_aggregates(measurements)
    events = filter_relevant_events(
        EVENT_TABLES["labevents"].in_common_form(labs), measurements
    )
    timestamp_aggs = [
        agg.of(agg.value).alias(name) for name, agg in partial_aggs.items()
    ]
    window_aggs = {
        name: Aggregate(agg.statistic, col(name)) for name, agg in partial_aggs.items()
    }
    timeline = events.groupBy("subject_id", "charttime").agg(*timestamp_aggs)
    aggregated = aggregate_in_window(stays, timeline, "subject_id", window, window_aggs)
    return aggregated.select(
        *map(quoted, stays.columns), *finalize_aggregates(measurements)
    )


def _label_along_timeline(
    stays: DataFrame, labs: DataFrame, rule: OutcomeRule
) -> DataFrame:
    n_readings = coalesce("n_readings", lit(0)).alias("n_readings")
    label = indicator(col("onset_time").isNotNull()).alias(rule.label)
    with_followup = _follow_along_timeline(stays, labs, rule)
    return with_followup.select(
        *map(quoted, stays.columns), rule.baseline, n_readings, label
    )


def _follow_along_timeline(
    stays: DataFrame, labs: DataFrame, rule: OutcomeRule
) -> DataFrame:
    """Add each stay's baseline, and the n_readings, peak and onset_time of its follow-up window.

    Each reading is first annotated with the end time of the earliest rise that starts from it. A stay's first rise is
    the minimum of these times over its follow-up window, unless that falls after the window ends. The ratio rule is
    evaluated by searching forward from the start of the window.
    """
    followup = rule.followup_window
    lookback = to_micros(rule.lookback_hours)
    timeline = aggregate_readings_by_time(
        valid_readings(labs, rule.items), ["subject_id"]
    )
    timeline = materialize(
        timeline.withColumn("position", epoch_micros(col("charttime")))
    )
    max_values = timeline.selectExpr("subject_id", "position", "highest AS value")

    def has_risen(value: Column) -> Column:
        return meets_rise_threshold(value - col("lowest"), rule.min_rise)

    def exceeds_baseline(value: Column) -> Column:
        return meets_ratio_threshold(value, col(rule.baseline), rule.min_ratio)

    min_values = timeline.selectExpr(
        "subject_id",
        "charttime",
        "lowest",
        "position AS start",
        f"position + {lookback} AS end",
    )
    rises = find_first_match(
        min_values, max_values, "subject_id", has_risen, lookback
    ).select("subject_id", "charttime", "found")
    with_rises = materialize(timeline.join(rises, ["subject_id", "charttime"], "left"))

    baseline_aggs = {rule.baseline: Aggregate("min", col("lowest"))}
    followup_aggs = {
        "n_readings": Aggregate("sum", col("n_readings")),
        "peak": Aggregate("max", col("highest")),
        "first_rise": Aggregate("min", col("found")),
    }
    summary = aggregate_in_window(
        stays, timeline, "subject_id", rule.baseline_window, baseline_aggs
    )
    intime_us = epoch_micros(col("intime"))
    bounds = {
        "start": intime_us + to_micros(followup.start_hours),
        "end": intime_us + to_micros(followup.end_hours),
    }
    summary = materialize(
        aggregate_in_window(
            summary, with_rises, "subject_id", followup, followup_aggs
        ).withColumns(bounds)
    )

    ratio_stays = summary.where(exceeds_baseline(col("peak"))).select(
        "stay_id", "subject_id", rule.baseline, *bounds
    )
    ratio_onsets = find_first_match(
        ratio_stays,
        max_values,
        "subject_id",
        exceeds_baseline,
        to_micros(followup.hours),
    )
    onset_us = least(expr("if(first_rise <= end, first_rise, NULL)"), "found")
    onset_time = col("intime") + (onset_us - intime_us) * expr("INTERVAL 1 MICROSECOND")
    return summary.join(
        ratio_onsets.select("stay_id", "found"), "stay_id", "left"
    ).withColumn("onset_time", onset_time)

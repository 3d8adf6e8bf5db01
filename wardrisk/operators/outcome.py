"""Compute baselines, outcome labels and supporting evidence from a laboratory marker.

The rules compare unrounded doubles, so 1.2 - 0.9 does not meet a threshold of 0.3. Before any window function runs,
readings are pre-aggregated into *points*: one row per stay and timestamp with the minimum and maximum value. This is
sufficient for both rules, because a rule fires at a timestamp if and only if it fires for the maximum value. It also
collapses duplicates and repeated tests before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnan,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from wardrisk.functions.numbers import indicator
from wardrisk.functions.sql_text import literal
from wardrisk.functions.times import (
    MICROS_PER_HOUR,
    duration_hours,
    elapsed_micros,
    to_micros,
    within_window,
)
from wardrisk.operators.joins import prepare_for_skew_join
from wardrisk.operators.temporal import add_rolling_min, window_join
from wardrisk.sources.tables import create_small_table
from wardrisk.studies.definition import OutcomeRule, TimeWindow
from wardrisk.workspace import materialize

ANCHOR_COLUMNS = ("stay_id", "subject_id", "intime")


def valid_readings(labs: DataFrame, item_ids: Sequence[int]) -> DataFrame:
    """Return the readings of the given items that have a timestamp and a positive value."""
    is_valid = (col("valuenum") > 0) & ~isnan("valuenum") & col("charttime").isNotNull()
    readings = labs.where(col("itemid").isin(*item_ids) & is_valid)
    return readings.select("labevent_id", "subject_id", "charttime", "valuenum")


def join_stay_readings(
    stays: DataFrame, labs: DataFrame, rule: OutcomeRule, window: TimeWindow
) -> DataFrame:
    """Join each stay to the patient's valid readings within the window. A reading can match multiple stays."""
    return window_join(
        stays.select(*ANCHOR_COLUMNS),
        valid_readings(labs, rule.items),
        "subject_id",
        window,
    )


def aggregate_readings_by_time(
    readings: DataFrame, group_cols: Sequence[str] = ANCHOR_COLUMNS
) -> DataFrame:
    """Compute lowest, highest and n_readings (a distinct count) per group and charttime. Groups default to stays."""
    return readings.groupBy(*group_cols, "charttime").agg(
        F.min("valuenum").alias("lowest"),
        F.max("valuenum").alias("highest"),
        count_distinct("labevent_id").alias("n_readings"),
    )


def meets_rise_threshold(rise: Column, min_rise: float | Column) -> Column:
    return coalesce(rise >= min_rise, lit(False))


def meets_ratio_threshold(
    value: Column, baseline: Column, min_ratio: float | Column
) -> Column:
    """Check the ratio to the baseline. A null baseline gives false, so only the rise rule applies in that case."""
    return coalesce(try_divide(value, baseline) >= min_ratio, lit(False))


def add_baseline(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Add each stay's baseline, or null if there is no reading in the baseline window."""
    readings = join_stay_readings(stays, labs, rule, rule.baseline_window)
    baselines = readings.groupBy("stay_id").agg(F.min("valuenum").alias(rule.baseline))
    return stays.join(baselines, "stay_id", "left").select(
        *stays.columns, rule.baseline
    )


def add_label(cohort: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Add the outcome label to stays that already have a baseline column. Stays without evidence are labelled 0."""
    points = aggregate_readings_by_time(
        join_stay_readings(cohort, labs, rule, rule.followup_window)
    ).drop("n_readings")
    summary = _summarize_followup(points, rule)
    return cohort.join(summary, "stay_id", "left").select(
        *cohort.columns, _label_column(rule)
    )


def label_stays(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Add the baseline, follow-up reading count (n_readings) and label in a single scan of the laboratory table."""
    points = aggregate_readings_by_time(
        join_stay_readings(stays, labs, rule, rule.whole_window)
    )
    n_readings = F.sum(
        when(_in_stay_window(rule.followup_window), col("n_readings"))
    ).alias("n_readings")
    summary = _summarize_followup(
        points, rule, _baseline_aggregate(col("lowest"), rule), n_readings
    )
    joined = stays.join(summary, "stay_id", "left").fillna(0, ["n_readings"])
    return joined.select(
        *stays.columns, rule.baseline, "n_readings", _label_column(rule)
    )


def add_recent_min(readings: DataFrame, key: str, lookback_hours: float) -> DataFrame:
    """Deduplicate readings and add recent_min, the rolling minimum per key over the lookback window."""
    points = readings.groupBy(key, "charttime").agg(F.min("valuenum").alias("lowest"))
    lookback = lit(to_micros(lookback_hours))
    minimums = add_rolling_min(
        points, [key], "charttime", col("lowest"), lookback, "recent_min"
    ).drop("lowest")
    return readings.distinct().join(minimums, [key, "charttime"])


def evaluate_followup_readings(
    stays: DataFrame, labs: DataFrame, rule: OutcomeRule
) -> DataFrame:
    """Return each distinct follow-up reading with its baseline, recent_min, rise_fired and ratio_fired."""
    readings = materialize(join_stay_readings(stays, labs, rule, rule.whole_window))
    baselines = prepare_for_skew_join(
        readings.groupBy("stay_id").agg(_baseline_aggregate(col("valuenum"), rule)),
        "stay_id",
    )
    followup = add_recent_min(
        readings.where(_in_stay_window(rule.followup_window)),
        "stay_id",
        rule.lookback_hours,
    )
    return followup.join(baselines, "stay_id").withColumns(
        _rule_flags(col("valuenum"), rule)
    )


def summarize_onsets(points: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Return baseline, onset_time, hours_to_onset, onset_rule, peak and peak_time for each stay with the outcome.

    ``points`` must cover the rule's whole window. It is read twice, so it should be materialized.
    """
    baselines = prepare_for_skew_join(
        points.groupBy("stay_id").agg(_baseline_aggregate(col("lowest"), rule)),
        "stay_id",
    )
    followup = _with_recent_min(
        points.where(_in_stay_window(rule.followup_window)), rule
    )
    flagged = followup.join(baselines, "stay_id").withColumns(
        _rule_flags(col("highest"), rule)
    )
    stays = flagged.groupBy("stay_id", "subject_id", "intime", rule.baseline).agg(
        F.min(when(col("rise_fired"), col("charttime"))).alias("first_rise"),
        F.min(when(col("ratio_fired"), col("charttime"))).alias("first_ratio"),
        F.max("highest").alias("peak"),
        min_by("charttime", struct(-col("highest"), "charttime")).alias("peak_time"),
    )
    onset = least("first_rise", "first_ratio")
    onset_rule = (
        when(col("first_rise") == col("first_ratio"), "both")
        .when(col("first_rise") == onset, "rise")
        .otherwise("ratio")
    )
    return stays.where(onset.isNotNull()).select(
        "stay_id",
        "subject_id",
        rule.baseline,
        onset.alias("onset_time"),
        duration_hours(col("intime"), onset).alias("hours_to_onset"),
        onset_rule.alias("onset_rule"),
        "peak",
        "peak_time",
    )


def find_onsets(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Run ``summarize_onsets`` for the given stays with a single scan of the laboratory table."""
    points = aggregate_readings_by_time(
        join_stay_readings(stays, labs, rule, rule.whole_window)
    ).drop("n_readings")
    return summarize_onsets(materialize(points), rule)


def times_to_onset(stays: DataFrame, labs: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Return time-to-event data for the stays that have follow-up readings.

    ``time`` is the number of microseconds to the onset, or to the last follow-up reading if the stay is censored.
    ``event`` is true if an onset was observed. The laboratory table is scanned once.
    """
    points = materialize(
        aggregate_readings_by_time(
            join_stay_readings(stays, labs, rule, rule.whole_window)
        ).drop("n_readings")
    )
    last_times = (
        points.where(_in_stay_window(rule.followup_window))
        .groupBy("stay_id")
        .agg(F.max("charttime").alias("last_time"))
    )
    end_times = last_times.join(
        summarize_onsets(points, rule).select("stay_id", "onset_time"),
        "stay_id",
        "left",
    )
    time = elapsed_micros(col("intime"), coalesce("onset_time", "last_time")).alias(
        "time"
    )
    return stays.join(end_times, "stay_id").select(
        *stays.columns, time, col("onset_time").isNotNull().alias("event")
    )


@dataclass(frozen=True)
class RuleVariant:
    """Alternative thresholds and windows for an outcome rule."""

    min_rise: float
    lookback_hours: float
    min_ratio: float
    followup_hours: float


def compare_rule_variants(
    stays: DataFrame,
    labs: DataFrame,
    rule: OutcomeRule,
    variants: Sequence[RuleVariant],
) -> DataFrame:
    """Return n_patients, n_positive and the positive labels gained and lost relative to ``rule``, per variant.

    Additional thresholds need no extra pass: each stay is aggregated to one row with its largest rise and peak for
    each pair of lookback and follow-up lengths, and all variants are evaluated on that row.
    """
    standard = RuleVariant(
        rule.min_rise,
        rule.lookback_hours,
        rule.min_ratio,
        rule.followup_window.end_hours,
    )
    windows = sorted(
        {
            (variant.lookback_hours, variant.followup_hours)
            for variant in (standard, *variants)
        }
    )

    def is_positive_sql(variant: RuleVariant) -> str:
        index = windows.index((variant.lookback_hours, variant.followup_hours))
        min_rise = literal(float(variant.min_rise))
        min_ratio = literal(float(variant.min_ratio))
        return f"(rise_{index} >= {min_rise} OR peak_{index} / baseline >= {min_ratio}) IS TRUE"

    extremes = stays.select("stay_id").join(
        _extremes_by_window(stays, labs, rule, windows), "stay_id", "left"
    )
    labels = extremes.selectExpr(
        f"{is_positive_sql(standard)} AS standard",
        f"posexplode(array({', '.join(map(is_positive_sql, variants))})) AS (variant, positive)",
    )
    counts = labels.groupBy("variant").agg(
        count("*").alias("n_patients"),
        count_if("positive").alias("n_positive"),
        count_if(col("positive") & ~col("standard")).alias("n_gained"),
        count_if(~col("positive") & col("standard")).alias("n_lost"),
    )
    variant_params = create_small_table(
        stays.sparkSession,
        [
            (index, *map(float, astuple(variant)))
            for index, variant in enumerate(variants)
        ],
        "variant int, min_rise double, lookback_hours double, min_ratio double, followup_hours double",
    )
    return variant_params.join(counts, "variant", "left").drop("variant").fillna(0)


def _extremes_by_window(
    stays: DataFrame,
    labs: DataFrame,
    rule: OutcomeRule,
    windows: Sequence[tuple[float, float]],
) -> DataFrame:
    """Compute each stay's baseline, plus rise_<i> and peak_<i> for the i-th pair of lookback and follow-up hours."""
    start = rule.followup_window.start_hours
    longest_followup = TimeWindow(start, max(end for _, end in windows))
    points = aggregate_readings_by_time(
        join_stay_readings(
            stays, labs, rule, longest_followup.spanning(rule.baseline_window)
        )
    )
    lookbacks = sorted({float(lookback) for lookback, _ in windows})
    points_with_min = add_rolling_min(
        points.withColumn("lookback", explode(lit(lookbacks))),
        ["stay_id", "lookback"],
        "charttime",
        when(_in_stay_window(longest_followup), col("lowest")),
        F.round(col("lookback") * MICROS_PER_HOUR).cast("bigint"),
        "recent_min",
    )
    aggregates = [_baseline_aggregate(col("lowest"), rule).alias("baseline")]
    for index, (lookback, end) in enumerate(windows):
        highest = when(
            (col("lookback") == lookback) & _in_stay_window(TimeWindow(start, end)),
            col("highest"),
        )
        aggregates += [
            F.max(highest - col("recent_min")).alias(f"rise_{index}"),
            F.max(highest).alias(f"peak_{index}"),
        ]
    return points_with_min.groupBy("stay_id").agg(*aggregates)


def _in_stay_window(window: TimeWindow) -> Column:
    return within_window(col("charttime"), col("intime"), window)


def _baseline_aggregate(value: Column, rule: OutcomeRule) -> Column:
    return F.min(when(_in_stay_window(rule.baseline_window), value)).alias(
        rule.baseline
    )


def _with_recent_min(points: DataFrame, rule: OutcomeRule) -> DataFrame:
    """Add the rolling minimum as recent_min, excluding readings outside the follow-up window."""
    followup_value = when(_in_stay_window(rule.followup_window), col("lowest"))
    lookback = lit(to_micros(rule.lookback_hours))
    return add_rolling_min(
        points, ["stay_id"], "charttime", followup_value, lookback, "recent_min"
    )


def _rule_flags(value: Column, rule: OutcomeRule) -> dict[str, Column]:
    return {
        "rise_fired": meets_rise_threshold(value - col("recent_min"), rule.min_rise),
        "ratio_fired": meets_ratio_threshold(value, col(rule.baseline), rule.min_ratio),
    }


def _summarize_followup(
    points: DataFrame, rule: OutcomeRule, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate points per stay into the follow-up's largest_rise and peak, plus any extra aggregates."""
    highest = when(_in_stay_window(rule.followup_window), col("highest"))
    aggregates = [
        F.max(highest - col("recent_min")).alias("largest_rise"),
        F.max(highest).alias("peak"),
    ]
    return (
        _with_recent_min(points, rule)
        .groupBy("stay_id")
        .agg(*aggregates, *extra_aggregates)
    )


def _label_column(rule: OutcomeRule) -> Column:
    rise_fired = meets_rise_threshold(col("largest_rise"), rule.min_rise)
    ratio_fired = meets_ratio_threshold(col("peak"), col(rule.baseline), rule.min_ratio)
    return indicator(rise_fired | ratio_fired).alias(rule.label)

"""Arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, pmod, year

from wardrisk.studies.definition import TimeWindow

MICROS_PER_HOUR = 3_600_000_000


def to_micros(hours: float) -> int:
    return round(hours * MICROS_PER_HOUR)


def shift_time(time: Column, hours: float) -> Column:
    return time + expr(f"INTERVAL {to_micros(hours)} MICROSECONDS") if hours else time


def elapsed_micros(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def duration_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return elapsed_micros(start, end) / float(MICROS_PER_HOUR)


def epoch_micros(time: Column) -> Column:
    return elapsed_micros(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def period_index(micros: Column, period_micros: Column) -> Column:
    """Return the index of the tumbling window containing ``micros``. Floor division handles pre-epoch times."""
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def within_window(time: Column, anchor: Column, window: TimeWindow) -> Column:
    """Return whether ``time`` falls within ``window`` relative to ``anchor``, with both bounds inclusive."""
    return time.between(
        shift_time(anchor, window.start_hours), shift_time(anchor, window.end_hours)
    )


def anchored_age(time: Column, anchor_year: Column, anchor_age: Column) -> Column:
    """Return the age in the calendar year of ``time`` for a patient aged ``anchor_age`` in ``anchor_year``."""
    return (year(time).cast("bigint") - anchor_year + anchor_age).try_cast("int")

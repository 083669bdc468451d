"""Event-time expressions. All timestamps are ``timestamp_ntz``, so the session time zone does not affect them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date of day number 0, and the start and end hours of the night window.
BASE_DATE = date(2020, 1, 1)
NIGHT_START, NIGHT_END = 22, 6

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
_DURATION_PATTERN = r"^\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?\z"
_CLOCK_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
_MAX_DURATION_DAYS = 5


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of the given date."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def event_timestamp(day: Column, time: Column, base_date: date = BASE_DATE) -> Column:
    """Build a timestamp by adding a day number and an ``H:M:S[.f]`` duration to the base date.

    ``25:00:00`` rolls over into the next day. Returns null if the duration is malformed or the result
    is outside the years 1 to 9999.
    """
    hours = F.substring_index(time, ":", 1).try_cast("long")
    minutes = F.substring_index(F.substring_index(time, ":", 2), ":", -1).try_cast(
        "long"
    )
    second_micros = F.rint(
        F.substring_index(time, ":", -1).try_cast("double") * 1e6
    ).try_cast("long")
    micros = (hours * 60 + minutes) * 60_000_000 + second_micros

    min_day = (date.min - base_date).days
    max_day = (date.max - base_date).days
    is_in_safe_range = day.between(min_day, max_day - _MAX_DURATION_DAYS)
    is_in_range = is_in_safe_range | (day + F.floor(micros / _MICROS_PER_DAY)).between(
        min_day, max_day
    )

    elapsed = (day.cast("long") * _MICROS_PER_DAY + micros) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return F.when(
        time.rlike(_DURATION_PATTERN),
        F.when(is_in_range, start_of_day(base_date) + elapsed),
    )


def hour_of_day(time: Column) -> Column:
    """Extract the hour from a clock time, returning null if it is invalid or has fractional seconds."""
    return F.when(
        time.rlike(_CLOCK_TIME_PATTERN), F.substring_index(time, ":", 1).try_cast("int")
    )


def night_flag(hour: Column, start: int = NIGHT_START, end: int = NIGHT_END) -> Column:
    """Return 1 if the hour is in the night window, and 0 if it is outside it or null."""
    return F.when((hour >= start) | (hour < end), 1).otherwise(0)


def _decimal_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, including the fractional part."""
    return _decimal_seconds_between(start, end).cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.floor(_decimal_seconds_between(start_of_day(_EPOCH), timestamp)).cast(
        "long"
    )


def truncate_to_period(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``period_seconds`` since the Unix epoch."""
    periods = F.floor(epoch_seconds(timestamp) / period_seconds)
    return start_of_day(_EPOCH) + periods * seconds_interval(period_seconds)


def day_number(timestamp: Column, base_date: date = BASE_DATE) -> Column:
    """Return the number of calendar days from the base date to a timestamp."""
    return F.datediff(timestamp.cast("date"), start_of_day(base_date).cast("date"))


def active_days(first_ts: Column, last_ts: Column) -> Column:
    """Count the full 24-hour periods between two timestamps, plus one, so 23:00 to 01:00 is a single day."""
    return F.floor((last_ts - first_ts).cast("long") / SECONDS_PER_DAY) + 1

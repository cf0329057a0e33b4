"""Column expressions for times of day, calendar features and cyclical encoding.

Timestamps are ``timestamp_ntz`` values, so results don't depend on the session time zone or on
daylight saving time.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column
from timepoint.functions.text import is_full_match

WeekStart = Literal["sun", "mon"]

MINUTES_PER_DAY = 1440
SLOT_MINUTES = 15
SLOTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES
AFTERNOON_PEAK = ((15, 18),)
# Stored features and fitted models use pi to five decimals.
FEATURE_PI = 3.14159

_EPOCH = "1970-01-01"
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def is_valid_clock(column: str) -> Column:
    """Return whether a column holds an ``HH:mm`` time from 00:00 to 23:59, ignoring surrounding spaces.

    This runs twice per raw record, so it uses two set lookups, which are three times as fast as a regex.
    """
    hours = ", ".join(f"'{hour:02d}:'" for hour in range(24))
    minutes = ", ".join(f"'{minute:02d}'" for minute in range(60))
    return F.expr(
        f"substr(trim(`{column}`), 1, 3) IN ({hours}) AND substr(trim(`{column}`), 4) IN ({minutes})"
    )


def clock_minutes(clock: ColumnOrName) -> Column:
    """Convert a string already validated by :func:`is_valid_clock` to minutes since midnight."""
    hhmm = F.replace(clock, F.lit(":")).try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def parse_clock(column: str) -> Column:
    """Parse an ``HH:mm`` column into minutes since midnight; null for invalid values like ``7:05`` or ``24:05``."""
    return clock_minutes(F.when(is_valid_clock(column), F.col(column)))


def minutes_interval(minutes: Column | int) -> Column:
    """Convert a number of minutes to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL 1 MINUTE") * minutes


def add_minutes(time: ColumnOrName, minutes: Column | int) -> Column:
    """Add wall-clock minutes to a timestamp, or to the start of a date."""
    return as_column(time).cast("timestamp_ntz") + minutes_interval(minutes)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in wall-clock seconds, for timestamps or dates."""
    return (
        as_column(end).cast("timestamp_ntz") - as_column(start).cast("timestamp_ntz")
    ).cast("bigint")


def wall_clock_epoch_seconds(time: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00."""
    return seconds_between(F.lit(_EPOCH), time)


def combine_date_clock(date: ColumnOrName, clock_column: str) -> Column:
    """Combine a date and an ``HH:mm`` column into a timestamp; null if either is missing or invalid."""
    return add_minutes(date, parse_clock(clock_column))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string into a timestamp; null if invalid or not an exact format match."""
    return F.when(
        is_full_match(text, _ISO_TIME_PATTERN),
        as_column(text).try_cast("timestamp_ntz"),
    )


def format_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, or a date as ``yyyy-MM-dd``.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def slot_start(time: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the start of the timestamp's tumbling window. Selecting it drops rows with a null timestamp."""
    return F.window(time, f"{minutes} minutes")["start"]


def slot_number(time: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the epoch."""
    return F.floor(wall_clock_epoch_seconds(time) / (60 * minutes))


def clock_parts(time: ColumnOrName) -> tuple[Column, Column]:
    """Return the hour and minute."""
    return F.hour(time), F.minute(time)


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the whole minutes since midnight."""
    hour, minute = clock_parts(time)
    return hour * 60 + minute


def seconds_since_midnight(time: ColumnOrName) -> Column:
    """Return the whole seconds since midnight."""
    return minute_of_day(time) * 60 + F.second(time)


def fractional_hour(time: ColumnOrName) -> Column:
    """Return the time of day in decimal hours, e.g. 8.5 for 08:30."""
    hour, minute = clock_parts(time)
    return hour + minute / 60


def time_of_day_bin(time: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the zero-based index of the timestamp's time-of-day bin, ignoring the date."""
    return F.floor(minute_of_day(time) / minutes)


def bin_label(time_bin: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Format the start of a time-of-day bin as ``HH:mm``."""
    start = as_column(time_bin) * minutes
    return F.when(
        start.isNotNull(), F.format_string("%02d:%02d", F.floor(start / 60), start % 60)
    )


def peak_flag(
    time: ColumnOrName, hour_ranges: Sequence[tuple[int, int]] = AFTERNOON_PEAK
) -> Column:
    """Return whether the timestamp falls in any of the ``(start, end)`` hour ranges, with ``end`` exclusive."""
    return F.hour(time).isin(
        [hour for start, end in hour_ranges for hour in range(start, end)]
    )


def day_of_week(date: ColumnOrName, week_start: WeekStart = "sun") -> Column:
    """Return the zero-based day of the week, counted from ``week_start``."""
    if week_start not in ("sun", "mon"):
        raise ValueError(f"week_start must be 'sun' or 'mon', not {week_start!r}")
    return F.dayofweek(date) - 1 if week_start == "sun" else F.weekday(date)


def weekend_flag(
    day_index: ColumnOrName, weekend_days: Sequence[int] = (5, 6)
) -> Column:
    """Return 1 if the day index is in ``weekend_days``, otherwise 0 (including for null).

    The default flags Friday and Saturday if the week starts on Sunday, and Saturday and Sunday if
    it starts on Monday.
    """
    return F.when(as_column(day_index).isin(*weekend_days), 1).otherwise(0)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return F.get(F.lit(names), F.weekday(date))


def cyclical_encode(
    value: ColumnOrName, period: float, pi: float = FEATURE_PI
) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the start and end of the period are adjacent."""
    angle = 2 * pi * as_column(value) / period
    return F.sin(angle), F.cos(angle)

"""Derive lateness and calendar features from raw stop records. No transformation here shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions import times
from timepoint.functions.lateness import (
    LATENESS_COLUMN,
    bucketize,
    clamp,
    delay_minutes,
)
from timepoint.operators.columns import drop_incomplete, normalize_strings

CLOCK_COLUMNS = ("timetable_time", "actual_time")
PREPARED_COLUMNS = (
    *schemas.FEATURES.names,
    "actual_time",
    "day_of_week",
    "timetable_hr",
    "timetable_min",
)

# Period of each cyclically encoded column.
CYCLE_PERIODS = {"timetable_hr": 24, "timetable_min": 60, "day_of_week": 7}
CYCLICAL_FEATURES = tuple(
    f"{name}_{component}" for name in CYCLE_PERIODS for component in ("sin", "cos")
)


def add_calendar_features(
    df: DataFrame, week_start: times.WeekStart = "sun"
) -> DataFrame:
    """Add day of week, scheduled hour and minute, their sine/cosine encodings, and a weekend flag."""
    hour, minute = times.clock_parts("timetable_time")
    weekday = times.day_of_week("calendar_date", week_start)
    features = {"is_weekend": times.weekend_flag("day_of_week")}
    for name, period in CYCLE_PERIODS.items():
        features[f"{name}_sin"], features[f"{name}_cos"] = times.cyclical_encode(
            name, period
        )
    time_parts = {"day_of_week": weekday, "timetable_hr": hour, "timetable_min": minute}
    return df.withColumns(time_parts).withColumns(features)


def add_lateness_bucket(df: DataFrame) -> DataFrame:
    """Add the ``lateness_bucket`` column."""
    return df.withColumn("lateness_bucket", bucketize(LATENESS_COLUMN))


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Normalize the string columns of raw records, except ``dataset`` and the time columns."""
    return normalize_strings(raw_df, exclude=("dataset", *CLOCK_COLUMNS))


def prepare_records(
    raw_df: DataFrame, wrap_midnight: bool = False, week_start: times.WeekStart = "sun"
) -> DataFrame:
    """Clean batch or streaming raw records and derive clamped lateness and all features.

    Records without an actual time are dropped. Records with an unparseable time are kept, with null
    lateness and the bucket ``Unknown``. With ``wrap_midnight``, ``actual_time`` is assigned the date that
    puts it closest to the scheduled time.
    """
    cleaned_df = clean_records(drop_incomplete(raw_df, ["actual_time"]))
    delay = delay_minutes(
        times.parse_clock("actual_time"),
        times.parse_clock("timetable_time"),
        wrap_midnight,
    )
    timestamps = {
        name: times.combine_date_clock("calendar_date", name) for name in CLOCK_COLUMNS
    }
    delay_df = cleaned_df.withColumns({"delay": delay, **timestamps})
    if wrap_midnight:
        delay_df = delay_df.withColumn(
            "actual_time", times.add_minutes("timetable_time", F.col("delay"))
        )
    clamped_df = delay_df.withColumn(
        LATENESS_COLUMN, F.when(F.isnotnull("calendar_date"), clamp("delay"))
    )
    return add_calendar_features(add_lateness_bucket(clamped_df), week_start).select(
        *PREPARED_COLUMNS
    )


def select_features(prepared_df: DataFrame) -> DataFrame:
    """Select the 24 feature table columns in schema order."""
    return prepared_df.select(schemas.FEATURES.names)


def scheduled_records(raw_df: DataFrame) -> DataFrame:
    """Return cleaned records that have a date and a valid timetable time, adding ``scheduled_minute``."""
    scheduled_df = raw_df.filter(
        F.isnotnull("calendar_date") & times.is_valid_clock("timetable_time")
    )
    return clean_records(scheduled_df).withColumn(
        "scheduled_minute", times.clock_minutes("timetable_time")
    )


def timed_records(raw_df: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Return scheduled records with a valid actual time, adding unclamped ``delay`` and clamped lateness."""
    valid_df = scheduled_records(raw_df.filter(times.is_valid_clock("actual_time")))
    delay = delay_minutes(
        times.clock_minutes("actual_time"), "scheduled_minute", wrap_midnight
    )
    return valid_df.withColumn("delay", delay).withColumn(
        LATENESS_COLUMN, clamp("delay")
    )

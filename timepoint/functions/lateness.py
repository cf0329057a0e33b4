"""Column expressions for computing, clamping and bucketing lateness in minutes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column, first_match
from timepoint.functions.times import MINUTES_PER_DAY

LATENESS_COLUMN = "lateness_minutes"
CAP_MINUTES = 60

# A stop event is early at or below EARLY_LIMIT, late above ON_TIME_LIMIT and extreme above EXTREME_LIMIT.
EARLY_LIMIT = -1
ON_TIME_LIMIT = 1
EXTREME_LIMIT = 30

# Inclusive upper bounds and labels of the lateness buckets. The labels use en dashes (U+2013).
BUCKET_EDGES = (-1, 1, 5, 15, 30)
BUCKET_LABELS = (
    "Early",
    "On Time",
    "1–5 min Late",
    "5–15 min Late",
    "15–30 min Late",
    "30+ min Late",
)
UNKNOWN_BUCKET = "Unknown"
ALL_BUCKETS = (*BUCKET_LABELS, UNKNOWN_BUCKET)


def wrap_delay_minutes(minutes: ColumnOrName) -> Column:
    """Wrap a time-of-day difference into the range -720 to 719 minutes, modulo one day."""
    half_day = MINUTES_PER_DAY // 2
    return F.pmod(as_column(minutes) + half_day, MINUTES_PER_DAY) - half_day


def delay_minutes(
    actual: ColumnOrName, scheduled: ColumnOrName, wrap_midnight: bool = False
) -> Column:
    """Return the actual minus the scheduled minute of the day; positive means late.

    Both times in a record share its service date, so 23:58 scheduled and 00:03 actual is treated as
    1,435 minutes early unless ``wrap_midnight`` is set.
    """
    minutes = as_column(actual) - as_column(scheduled)
    return (wrap_delay_minutes(minutes) if wrap_midnight else minutes).cast("double")


def clamp(
    value: ColumnOrName, low: float = -CAP_MINUTES, high: float = CAP_MINUTES
) -> Column:
    """Clamp values to ``[low, high]``. Null and NaN return null rather than a bound."""
    value = as_column(value).cast("double")
    clamped = F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), value))
    return F.when(value.isNotNull() & ~F.isnan(value), clamped)


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float] = BUCKET_EDGES,
    labels: Sequence[str] = BUCKET_LABELS,
    unknown_label: str = UNKNOWN_BUCKET,
) -> Column:
    """Return the label of the value's bucket. Upper edges are inclusive and the last bucket is unbounded."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one more label than edges")
    value = as_column(value)
    bucket_cases = [(value <= edge, label) for edge, label in zip(edges, labels)]
    return first_match(
        [(value.isNull() | F.isnan(value), unknown_label), *bucket_cases],
        otherwise=labels[-1],
    )

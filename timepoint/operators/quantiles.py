"""Exact quantiles for columns of any cardinality.

Spark's ``percentile`` collects all of a group's distinct values in a single task. That works for lateness,
which has 121 distinct values, but not for high-cardinality columns such as stop IDs or timestamps.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions import weighted
from timepoint.functions.common import ColumnOrName
from timepoint.functions.times import wall_clock_epoch_seconds
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.ranking import order_statistics, with_running_total

MAX_VALUES_PER_TASK = 100_000


def _interpolate_quantile(value: str, level: float) -> Column:
    position = (F.col("group_total") - 1) * float(level)
    lower_value = F.min(
        F.when(F.col("running_total") > F.floor(position), F.col(value))
    )
    upper_value = F.min(F.when(F.col("running_total") > F.ceil(position), F.col(value)))
    return lower_value + (position - F.floor(position)) * (upper_value - lower_value)


def grouped_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    *aggregates: Column,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute interpolated quantiles per group of a frequency table, with one column per entry in ``levels``.

    Additional ``aggregates`` are computed in the same aggregation. If the row count of the largest
    group is known, pass it as ``largest_group`` to skip the sort when it is small enough.
    """
    if largest_group is not None and largest_group <= MAX_VALUES_PER_TASK:
        quantiles = [
            weighted.quantile(value, level).alias(name)
            for name, level in levels.items()
        ]
        return counts.groupBy(*by).agg(*quantiles, *aggregates)
    cumulative_df = with_running_total(counts, by, value, RECORD_COUNT_COLUMN)
    quantiles = [
        _interpolate_quantile(value, level).alias(name)
        for name, level in levels.items()
    ]
    return (
        cumulative_df.groupBy(*by, "group_total")
        .agg(*quantiles, *aggregates)
        .drop("group_total")
    )


def time_quantile(
    df: DataFrame, time_col: ColumnOrName, level: float = 0.8
) -> datetime | None:
    """Return the linearly interpolated timestamp quantile, floored to the second, or ``None`` if there are no values."""

    def get_fractional_rank(count: int) -> Fraction:
        return 1 + Fraction(str(level)) * (count - 1)

    def get_bounding_ranks(count: int) -> tuple[int, int]:
        return math.floor(get_fractional_rank(count)), math.ceil(
            get_fractional_rank(count)
        )

    count, seconds_by_rank = order_statistics(
        df, wall_clock_epoch_seconds(time_col), get_bounding_ranks
    )
    if count == 0:
        return None
    lower_value, upper_value = (
        seconds_by_rank[rank] for rank in get_bounding_ranks(count)
    )
    return datetime(1970, 1, 1) + timedelta(
        seconds=math.floor(
            lower_value + get_fractional_rank(count) % 1 * (upper_value - lower_value)
        )
    )

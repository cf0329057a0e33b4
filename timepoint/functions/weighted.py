"""Weighted aggregates over frequency tables, where each row represents ``records`` identical observations.

Lateness has at most 121 distinct values, so pre-aggregating by value reduces even heavily skewed
groups to a few rows on the map side and makes exact quantiles cheap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column

RECORD_COUNT_COLUMN = "records"


def count(condition: Column | None = None) -> Column:
    """Count observations, optionally only those matching ``condition``; 0 if there are none."""
    weight = (
        F.col(RECORD_COUNT_COLUMN)
        if condition is None
        else F.when(condition, F.col(RECORD_COUNT_COLUMN))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def share(condition: Column) -> Column:
    """Return the fraction of observations matching ``condition``."""
    return F.try_divide(count(condition), count())


def total(value: ColumnOrName) -> Column:
    """Return the weighted sum of the values."""
    return F.sum(as_column(value).cast("double") * F.col(RECORD_COUNT_COLUMN))


def mean(value: ColumnOrName) -> Column:
    """Return the weighted mean of the non-null values."""
    return F.try_divide(total(value), count(as_column(value).isNotNull()))


def scatter(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sum of cross-deviations (co-moment) of two non-null columns; exactly 0 if either is constant.

    To avoid precision loss, center the values first if their mean is much larger than their spread.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    product = as_column(left).cast("double") * as_column(right)
    return F.when(both_vary, total(product) - total(left) * mean(right)).otherwise(0.0)


def weighted_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null for fewer than two observations."""
    num_observations = count(as_column(value).isNotNull())
    return F.when(
        num_observations > 1,
        F.sqrt(F.try_divide(scatter(value, value), num_observations - 1)),
    )


def quantile(value: ColumnOrName, level: float) -> Column:
    """Return the exact interpolated quantile. Intended for groups with a bounded number of distinct values."""
    return F.percentile(value, level, F.col(RECORD_COUNT_COLUMN))

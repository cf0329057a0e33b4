"""Column expressions for the value arrays of packed series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName


def tail(values: ColumnOrName, length: int) -> Column:
    """Return the last ``length`` elements. Unlike a negative ``slice``, this returns shorter arrays unchanged."""
    return F.slice(values, F.greatest(F.size(values) - length + 1, F.lit(1)), length)


def last_value(values: ColumnOrName) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(values, F.lit(-1))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return F.try_divide(array_sum(values), F.size(values))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def run_lengths(starts: ColumnOrName) -> Column:
    """Convert ascending start positions to run lengths. The last run has length 1."""
    next_starts = F.slice(starts, 2, F.size(starts))
    return F.zip_with(
        starts,
        next_starts,
        lambda start, end: F.coalesce((end - start).cast("int"), F.lit(1)),
    )


def repeat_elements(values: ColumnOrName, counts: ColumnOrName) -> Column:
    """Repeat each value by its corresponding count (run-length decoding)."""
    return F.flatten(F.zip_with(values, counts, F.array_repeat))


def mean_absolute_change(values: ColumnOrName, lag: Column | int = 1) -> Column:
    """Return the mean absolute difference between elements ``lag`` apart, or null if there are no such pairs."""
    num_pairs = F.greatest(F.size(values) - lag, F.lit(0))
    earlier = F.slice(values, 1, num_pairs)
    later = F.slice(values, lag + 1, num_pairs)
    return F.try_divide(
        array_sum(F.zip_with(earlier, later, lambda a, b: F.abs(b - a))), num_pairs
    )


def sorted_quantile(sorted_values: ColumnOrName, level: float) -> Column:
    """Return the quantile of an ascending array, interpolated at position ``level * (n - 1)``; null if empty."""
    position = (F.size(sorted_values) - 1) * float(level)
    lower_index = F.floor(position).cast("int")
    low = F.get(sorted_values, lower_index)
    high = F.get(sorted_values, F.ceil(position).cast("int"))
    return low + (position - lower_index) * (high - low)

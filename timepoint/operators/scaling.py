"""Z-score standardization using the mean and population standard deviation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column


class Scale(NamedTuple):
    """A column's mean (``centre``) and population standard deviation (``spread``, 1 for a constant column)."""

    centre: float = 0.0
    spread: float = 1.0

    def standardize(self, value: ColumnOrName) -> Column:
        """Convert a value to its z-score."""
        return (as_column(value) - self.centre) / self.spread

    def unstandardize(self, z_score: ColumnOrName) -> Column:
        """Convert a z-score back to the original units."""
        return as_column(z_score) * self.spread + self.centre


def fit_scale(df: DataFrame, column: str) -> Scale:
    """Fit a :class:`Scale` to a column's non-null values."""
    mean, stddev = df.agg(F.avg(column), F.stddev_pop(column)).first()
    return Scale(mean or 0.0, stddev or 1.0)

"""Column expressions for vectors stored as arrays of doubles."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < inf), F.lit(False))


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of the vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))

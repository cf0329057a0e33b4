"""Deterministic random numbers derived from a row's key rather than its position in a partition.

Unlike ``rand`` and ``randomSplit``, they are stable across task retries and changes in
input order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName

SEED = 42
_MANTISSA_BITS = 53


def random_sort_key(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a 64-bit hash that sorts the keys in pseudorandom order.

    Distinct integer keys never collide. Different salts give independent values, so sampling is
    uncorrelated with split assignment.
    """
    return F.xxhash64(F.lit(salt), F.lit(seed), key)


def uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    top_bits = F.shiftrightunsigned(
        random_sort_key(key, seed, salt), 64 - _MANTISSA_BITS
    )
    return top_bits / float(2**_MANTISSA_BITS)

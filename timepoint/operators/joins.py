"""Salted join that keeps task sizes bounded when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName

# Maximum number of keys to salt. Any other key accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 4096


def _find_hot_keys(keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return the salt count for the most frequent keys. Keys are hashed, so each takes 16 bytes regardless of length."""
    key_counts = (
        keys_df.groupBy(F.xxhash64(join_key).alias("_hot"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
    )
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return (
        key_counts.orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", num_salts.alias("_salts"))
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: ColumnOrName,
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join an arbitrarily skewed fact table to a lookup table with few rows per key.

    Fact rows with a hot key (including null) are salted with a hash of ``salt_by``, and the matching lookup rows
    are replicated for each salt. Detecting hot keys takes an extra scan of ``fact_df``; pass ``keys_df`` to scan a
    cheaper table with the same key column instead. Streaming input cannot be counted up front, so it is not salted.
    """
    if fact_df.isStreaming:
        return fact_df.join(lookup_df, join_key, how)
    hot_keys = F.broadcast(
        _find_hot_keys(fact_df if keys_df is None else keys_df, join_key)
    )
    is_hot_key = F.xxhash64(join_key) == F.col("_hot")
    num_salts = F.coalesce("_salts", F.lit(1))
    # Align the key types, since equal values only hash the same if they have the same type.
    lookup_df = lookup_df.withColumn(
        join_key, F.col(join_key).try_cast(fact_df.schema[join_key].dataType)
    )
    fact_df = fact_df.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    lookup_df = lookup_df.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        fact_df.drop(*hot_keys.columns)
        .join(lookup_df.drop(*hot_keys.columns), [join_key, "_salt"], how)
        .drop("_salt")
    )

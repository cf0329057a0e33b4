"""Reproducible samples, train/test splits and folds without a global sort. Keys must uniquely identify rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.common import first_match
from timepoint.functions.draws import SEED, random_sort_key, uniform
from timepoint.operators.columns import frequency_table
from timepoint.operators.ranking import order_statistics

# Target row count of each exported sample.
SAMPLE_SIZES = (10_000, 50_000, 100_000)


def sample_draw(key_col: str | None, seed: int = SEED) -> Column:
    """Return a uniform draw from 0 to 1 per row. Rows are sampled if it is below the sampling fraction."""
    return F.rand(seed) if key_col is None else uniform(key_col, seed, "sample")


def _with_sample_draw(df: DataFrame, key_col: str | None, seed: int) -> DataFrame:
    return df.withColumn("_draw", sample_draw(key_col, seed))


def with_sample_flag(
    df: DataFrame, size: int, key_col: str | None, seed: int = SEED
) -> DataFrame:
    """Add a ``sampled`` flag that marks a uniform random sample of approximately ``size`` rows."""
    fraction = size / max(df.count(), 1)
    return (
        _with_sample_draw(df, key_col, seed)
        .withColumn("sampled", F.col("_draw") < fraction)
        .drop("_draw")
    )


def nested_samples(
    df: DataFrame,
    sizes: Sequence[int] = SAMPLE_SIZES,
    key_col: str | None = None,
    seed: int = SEED,
    total_rows: int | None = None,
) -> DataFrame:
    """Draw nested samples of approximately the given sizes in one scan, labelled by ``sample_size``.

    Proportional allocation gives every stratum the same sampling fraction, ``size / total_rows``, so
    no stratification column is needed. Without ``key_col``, draws depend on row order, so ``df``
    should be read directly from files. Pass ``total_rows`` if the row count is known.
    """
    total_rows = max(df.count() if total_rows is None else total_rows, 1)
    largest_sample_df = _with_sample_draw(df, key_col, seed).filter(
        F.col("_draw") < max(sizes) / total_rows
    )
    matching_sizes = F.filter(
        F.lit(sorted(set(sizes))), lambda size: F.col("_draw") < size / total_rows
    )
    return largest_sample_df.withColumn("sample_size", F.explode(matching_sizes)).drop(
        "_draw"
    )


def largest_remainder_quotas(
    counts: Mapping[Hashable, int], size: int
) -> dict[Hashable, int]:
    """Allocate ``size`` rows across strata by the largest remainder method; ties go to the earlier stratum."""
    total = sum(counts.values())
    if total <= size:
        return dict(counts)
    quotas = {stratum: size * count // total for stratum, count in counts.items()}
    by_remainder = sorted(counts, key=lambda stratum: -(size * counts[stratum] % total))
    for stratum in by_remainder[: size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    strata: Sequence[Hashable],
    size: int,
    key_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows from the given strata, or all if fewer, ranked by ``draw_no`` per stratum.

    Each stratum contributes the rows with its lowest draws. A first pass counts draws in log2
    buckets to find a cutoff, so at most about twice the quota has to be ranked.
    """
    draws_df = _with_sample_draw(
        df.filter(F.col(stratum_col).isin(*strata)), key_col, seed
    )
    draws_df = draws_df.withColumn(
        "_octave", F.coalesce(F.floor(F.log2("_draw")), F.lit(-64))
    )
    bucket_counts = defaultdict(dict)
    for stratum, bucket, count in frequency_table(
        draws_df, stratum_col, "_octave"
    ).collect():
        bucket_counts[stratum][bucket] = count
    quotas = largest_remainder_quotas(
        {s: sum(bucket_counts[s].values()) for s in strata}, size
    )
    quotas = {stratum: quota for stratum, quota in quotas.items() if quota}

    def find_cutoff_bucket(stratum: Hashable) -> int:
        sorted_buckets = sorted(bucket_counts[stratum])
        cumulative_counts = accumulate(
            bucket_counts[stratum][bucket] for bucket in sorted_buckets
        )
        return next(
            bucket
            for bucket, count in zip(sorted_buckets, cumulative_counts)
            if count >= quotas[stratum]
        )

    def map_strata(value_fn: Callable[[Hashable], int]) -> Column:
        return first_match(
            (F.col(stratum_col) == stratum, value_fn(stratum)) for stratum in quotas
        )

    candidates_df = draws_df.filter(F.col("_octave") <= map_strata(find_cutoff_bucket))
    ranked_df = candidates_df.withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy(stratum_col).orderBy("_draw", key_col)),
    )
    return ranked_df.filter(F.col("draw_no") <= map_strata(quotas.get)).drop(
        "_draw", "_octave"
    )


def _even_sizes(count: int, num_parts: int) -> list[int]:
    return [
        count // num_parts + (part < count % num_parts) for part in range(num_parts)
    ]


def _part_number(
    df: DataFrame, sort_key: Column, sizes_fn: Callable[[int], list[int]]
) -> Column:
    """Split a unique integer sort key into consecutive parts sized by ``sizes_fn``; return the 0-based part index."""

    def get_boundary_ranks(count: int) -> list[int]:
        return list(accumulate(sizes_fn(count)))[:-1]

    count, values_by_rank = order_statistics(df, sort_key, get_boundary_ranks)
    boundary_ranks = get_boundary_ranks(count)
    return first_match(
        (
            (sort_key <= values_by_rank[rank], part)
            for part, rank in enumerate(boundary_ranks)
            if rank
        ),
        len(boundary_ranks),
    )


def assign_consecutive_folds(
    df: DataFrame, key_col: str, num_folds: int = 5
) -> DataFrame:
    """Add a 1-based ``fold`` by splitting an integer key into near-equal consecutive ranges, larger folds first."""
    return df.withColumn(
        "fold",
        _part_number(df, F.col(key_col), lambda count: _even_sizes(count, num_folds))
        + 1,
    )


def train_test_split(
    df: DataFrame,
    key_col: str,
    test_size: float = 0.3,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a random, unstratified ``split`` and, for training rows, a 1-based ``fold``.

    The test set gets exactly ``ceil(test_size * count)`` rows, and fold sizes differ by at most one row.
    """
    if not 0 <= test_size < 1 or num_folds < 1:
        raise ValueError(
            "test_size must be at least 0 and below 1, and folds at least 1"
        )

    def get_split_sizes(count: int) -> list[int]:
        test_count = math.ceil(Fraction(str(test_size)) * count)
        return [test_count, *_even_sizes(count - test_count, num_folds)]

    folds_df = df.withColumn(
        "fold",
        _part_number(df, random_sort_key(key_col, seed, "split"), get_split_sizes),
    )
    is_train = F.col("fold") > 0
    return folds_df.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, F.col("fold")),
        }
    )

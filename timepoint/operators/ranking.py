"""Global row numbers, running totals and order statistics for tables too large to sort in one task."""

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.common import (
    ColumnOrName,
    as_column,
    nested_literal,
    first_match,
)
from timepoint.workspace import materialize

# Each pass of order_statistics splits every unresolved interval into at most 2**12 + 1 bins.
_BIN_BITS = 12


def _number_within_ranges(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number rows globally by sorting each range partition and offsetting it by the preceding row count.

    The partition ID is kept as ``_range``. Range boundaries are sampled, so the partitions are
    materialized before they are counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        materialized_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    position = F.col("_id") + nested_literal(offsets, "array<bigint>")[F.col("_range")]
    return materialized_df.withColumn(output_col, position).drop("_id")


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    fits_one_task: bool = False,
) -> DataFrame:
    """Add a consecutive, 1-based row number. End ``order_by`` with a tie-breaker if the sort key may be skewed.

    Set ``fits_one_task`` for a table known to be small to skip materialization.
    """
    if fits_one_task:
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, F.monotonically_increasing_id() + 1)
        )
    return _number_within_ranges(df, order_by, output_col).drop("_range")


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    top_df = with_position(df.orderBy(*order_by).limit(k), order_by, fits_one_task=True)
    return top_df.withColumn("position", F.col("position").cast("int"))


def with_group_position(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global ``position`` and a per-group row number, sorted by ``group_col`` and then ``order_by``.

    ``group_col`` must be non-null. The join key for each group's start position includes the range
    partition, so a skewed group stays distributed across tasks.
    """
    numbered_df = _number_within_ranges(df, [group_col, *order_by], "position")
    starts_df = numbered_df.groupBy(group_col, "_range").agg(
        F.min("position").alias("_start")
    )
    starts_df = starts_df.withColumn(
        "_start", F.min("_start").over(Window.partitionBy(group_col))
    )
    group_position = F.col("position") - F.col("_start") + 1
    return numbered_df.join(starts_df, [group_col, "_range"]).select(
        *df.columns, "position", group_position.alias(output_col)
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``weight_col`` for each group.

    A group may span any number of tasks. Values of ``order_col`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # A struct join key is null-safe on its fields, so null groups survive the join.
    partitioned_df = partitioned_df.withColumn(
        "_piece", F.struct("_range", *group_cols)
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in group_cols))
    subtotals_df = partitioned_df.groupBy("_piece").agg(
        F.sum(weight_col).alias("_weight")
    )
    subtotals_df = subtotals_df.select(
        "_piece",
        (
            F.sum("_weight").over(group_window.orderBy("_piece._range"))
            - F.col("_weight")
        ).alias("_before"),
        F.sum("_weight").over(group_window).alias("group_total"),
    )
    running_total = F.col("_before") + F.sum(weight_col).over(
        Window.partitionBy("_piece").orderBy(order_col)
    )
    return partitioned_df.join(subtotals_df, "_piece").select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )


@dataclass(frozen=True)
class _Search:
    """Search state for the ``rank``-th smallest value between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    rank: int

    def narrowed(self, bins: Sequence[tuple[int, int, int]]) -> "_Search":
        cumulative_counts = list(accumulate(bin_count for _, _, bin_count in bins))
        index = bisect.bisect_left(cumulative_counts, self.rank)
        low, high, bin_count = bins[index]
        rank = self.rank - cumulative_counts[index] + bin_count
        if rank == 1:
            return _Search(low, low, 1)
        return _Search(high, high, 1) if rank == bin_count else _Search(low, high, rank)


def _histogram_bins(
    values_df: DataFrame, intervals: set[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return ``(min, max, count)`` for each non-empty bin of the disjoint intervals, in ascending order."""
    value = F.col("value")
    cases = []
    for low, high in intervals:
        shift = max((high - low).bit_length() - _BIN_BITS, 0)
        bin_start = F.greatest(
            F.shiftleft(F.shiftright(value, shift), shift), F.lit(low)
        )
        cases.append((value.between(low, high), bin_start))
    binned_df = values_df.withColumn("bin", first_match(cases)).filter(
        F.isnotnull("bin")
    )
    bins_df = (
        binned_df.groupBy("bin")
        .agg(F.min(value), F.max(value), F.count("*"))
        .drop("bin")
    )
    return sorted(map(tuple, bins_df.collect()))


def order_statistics(
    df: DataFrame, column: ColumnOrName, ranks_fn: Callable[[int], Sequence[int]]
) -> tuple[int, dict[int, int]]:
    """Find the exact values of an integer column at given ranks, without sorting or shuffling the rows.

    ``ranks_fn`` maps the non-null count to the requested 1-based ranks; out-of-range ranks are
    ignored. Returns that count and the value at each rank. Each pass builds a histogram of a few
    thousand bins and keeps only those containing a requested rank, so at most six passes are needed.
    """
    values_df = df.select(as_column(column).cast("bigint").alias("value"))
    int64_range = (-(2**63), 2**63 - 1)
    bins = _histogram_bins(values_df, {int64_range})
    count = sum(bin_count for _, _, bin_count in bins)
    searches = {
        rank: _Search(*int64_range, rank).narrowed(bins)
        for rank in ranks_fn(count)
        if 1 <= rank <= count
    }
    while unresolved := {
        rank: search for rank, search in searches.items() if search.low < search.high
    }:
        bins = _histogram_bins(
            values_df, {(search.low, search.high) for search in unresolved.values()}
        )
        for rank, search in unresolved.items():
            searches[rank] = search.narrowed(
                [b for b in bins if search.low <= b[0] <= search.high]
            )
    return count, {rank: search.low for rank, search in searches.items()}

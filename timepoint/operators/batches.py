"""Helpers for running NumPy on Arrow batches inside tasks, for linear algebra that is slow in Spark SQL."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import timepoint

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(timepoint)

_ENTRY_SCHEMA = "index bigint, value double"


def padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert lists to right-aligned matrix rows, left-padded with NaN."""
    lengths = pc.list_value_length(lists).to_numpy()
    width = lengths.max(initial=0)
    matrix = np.full((len(lengths), width), np.nan)
    matrix[np.arange(width) >= (width - lengths)[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _entries(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"index": np.arange(array.size), "value": array.ravel()})


def _sum_entries(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    totals = entries.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    array = np.zeros(shape)
    array.flat[totals["index"].to_numpy()] = totals["value"].to_numpy()
    return array


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute a fixed-shape array for each batch and return the element-wise sum.

    Partial sums are aggregated in Spark, so the driver collects one array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _entries(sum(map(summarize, batches), np.zeros(shape)))

    return _sum_entries(df.mapInArrow(sum_partition, _ENTRY_SCHEMA), shape)


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    group_id: Column,
    num_groups: int,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by a zero-based ``group_id`` and apply ``combine`` to each group.

    Each group runs in its own task and must fit in that task's memory.
    """
    partitioned = (
        df.withColumn("_group", group_id).repartitionById(num_groups, "_group")
        for df in (left, right)
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (df.toDF(*df.columns).groupBy("_group") for df in partitioned)
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: combine(left_table, right_table), schema
    )

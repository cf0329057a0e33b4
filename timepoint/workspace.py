"""Utilities for persisting intermediate results to shared storage and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepoint.sources.folders import Folder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_dirs: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    If it is unset, fall back to the system temp directory in local mode and raise otherwise.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary_child("timepoint").path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage, valid until the application exits."""
    return (
        f"{_get_session_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.options(**(options or {})).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    Use this to avoid recomputing a result that several downstream steps read. The data survives executor loss.
    """
    spark = df.sparkSession
    staging_dir = Folder(
        spark, _get_session_dir(spark, get_shared_dir(spark))
    ).make_child(f"stage-{uuid.uuid4().hex}")
    materialized_df = overwrite_table(df, staging_dir.path, partition_by, options)
    _materialized_dirs[materialized_df] = staging_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _materialized_dirs.pop(df).remove()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows.

    The rows are passed as an Arrow table, so Spark has size statistics and needs no Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit.

    A streaming query started inside the block keeps its own copy of the overrides.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

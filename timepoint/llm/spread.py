"""Checkpointing and broadcast helpers for long-running jobs."""

import pickle
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from time import monotonic

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from timepoint.workspace import release_materialized, materialize

LONG_STEP_SECONDS = 5

_checkpoints: ContextVar[list[DataFrame]] = ContextVar("steps")


def _release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC. Spark keeps shuffle files until their owners are collected, by default for up to 30 minutes."""
    spark.sparkContext._jvm.System.gc()


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so that losing an executor recomputes at most one step.

    Small row groups keep memory bounded when reading back rows that hold entire documents.
    """
    options = {
        "compression": "zstd",
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    start_time = monotonic()
    checkpoint_df = materialize(df, options=options)
    _checkpoints.get([]).append(checkpoint_df)
    if monotonic() - start_time > LONG_STEP_SECONDS:
        _release_shuffles(df.sparkSession)
    return checkpoint_df


def release_checkpoint(df: DataFrame) -> None:
    """Release a checkpoint early, before the operator that created it finishes."""
    checkpoints = _checkpoints.get([])
    checkpoints[:] = [checkpoint for checkpoint in checkpoints if checkpoint is not df]
    release_materialized(df)
    _release_shuffles(df.sparkSession)


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to checkpoint its result and then release its intermediate checkpoints."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _checkpoints.set(checkpoints := [])
        try:
            result = operator(*args, **kwargs)
        finally:
            _checkpoints.reset(token)
        result = checkpoint_step(result)
        release_materialized(*checkpoints)
        return result

    return wrapper


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definition. Each worker reuses its copy, and its caches, across tasks."""

    class CloudPickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudPickleWrapper())

"""Streaming file sources, and helpers that run a query into one of two exactly-once sinks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from timepoint import schemas
from timepoint.sources.deliveries import read_periods
from timepoint.workspace import session_settings

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 64 << 30


def get_table_path(output: str) -> str:
    """Return the path of a streaming job's output table."""
    return f"{output}/table"


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)


def read_parquet_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream a Parquet file, or a directory of incoming Parquet files, using the named table's schema."""
    parent, separator, basename = source.rstrip("/").rpartition("/")
    # File stream sources require a directory or a glob. Turning the basename into a glob also allows a single file.
    pattern = f"{parent}{separator}{{{basename}}}"
    return (
        _create_stream_reader(spark)
        .schema(schemas.TABLE_SCHEMAS[name])
        .parquet(pattern)
    )


def read_stop_records_stream(
    spark: SparkSession, source: str, periods: Mapping[str, str] | None
) -> DataFrame:
    """Stream stop records from Parquet, or from each period's CSV directory or glob under ``source``."""
    if periods is None:
        return read_parquet_stream(spark, source, "stop_records")
    return read_periods(_create_stream_reader(spark), source, periods)


def _start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, output: str, trigger_interval: str | None
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. The sink's metadata log hides uncommitted files."""
    _await_termination(
        _start(
            df.writeStream.format("parquet").option("path", get_table_path(output)),
            output,
            trigger_interval,
        )
    )
    return df.sparkSession.read.schema(df.schema).parquet(get_table_path(output))


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch ID. Batches may be replayed.

    ``settings`` are Spark configuration overrides that apply only to this query.
    """
    with session_settings(df.sparkSession, settings or {}):
        query = _start(
            df.writeStream.outputMode("update").foreachBatch(batch_handler),
            output,
            trigger_interval,
        )
    _await_termination(query)

"""Streaming aggregations backed by Spark's state store. Each micro-batch upserts only the rows that changed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.functions import times
from timepoint.functions.lateness import LATENESS_COLUMN, ON_TIME_LIMIT
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import frequency_table
from timepoint.operators.records import prepare_records, timed_records
from timepoint.sources.deliveries import parse_lines
from timepoint.sources.upsert_table import UpsertTable, partition_by_day
from timepoint.streaming.runner import (
    read_stop_records_stream,
    for_each_batch,
    read_parquet_stream,
    get_table_path,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's changes, and skip the per-key lookup that is only needed to count state rows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every batch commits every state partition, so use few partitions when there are only a few rows per period.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def _upsert_aggregates(
    aggregates_df: DataFrame,
    keys: list[str],
    output: str,
    every: str | None,
    conf: Mapping[str, str],
    partition_expr: Column | int = 0,
) -> DataFrame:
    table = UpsertTable(
        aggregates_df.sparkSession,
        get_table_path(output),
        aggregates_df.schema,
        keys,
        partition_expr,
    )
    for_each_batch(aggregates_df, table.upsert, output, every, conf)
    return table.read()


def stream_summary(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    periods: Mapping[str, str] | None = None,
    wrap_midnight: bool = False,
) -> DataFrame:
    """Count records per period and lateness bucket, directly from incoming CSV files or archived lines."""
    keys = ["dataset", "lateness_bucket"]
    if periods is None:
        raw_df = parse_lines(read_parquet_stream(spark, source, "stop_csv_lines"))
    else:
        raw_df = read_stop_records_stream(spark, source, periods)
    counts_df = _upsert_aggregates(
        frequency_table(prepare_records(raw_df, wrap_midnight), *keys),
        keys,
        output,
        every,
        _SMALL_STATE_CONF,
    )
    return counts_df.withColumn(
        "share",
        F.col(RECORD_COUNT_COLUMN)
        / F.sum(RECORD_COUNT_COLUMN).over(Window.partitionBy("dataset")),
    )


def stream_route_slots(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    periods: Mapping[str, str] | None = None,
    wrap_midnight: bool = False,
) -> DataFrame:
    """Aggregate lateness per route and 15-minute slot of scheduled time, updating slots as late data arrives.

    There is no watermark, so the state keeps a row per route and slot. It is stored on disk in RocksDB unless the
    session sets a state store provider. The table is partitioned by day, and a batch writes only the days it affects.
    """
    timed_df = timed_records(
        read_stop_records_stream(spark, source, periods), wrap_midnight
    )
    slot_start_minute = (
        F.col("scheduled_minute") - F.col("scheduled_minute") % times.SLOT_MINUTES
    )
    slots_df = timed_df.groupBy(
        "route", times.add_minutes("calendar_date", slot_start_minute).alias("slot")
    ).agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.avg(LATENESS_COLUMN).alias("avg_lateness"),
        F.max(LATENESS_COLUMN).alias("max_lateness"),
        F.count_if(F.col(LATENESS_COLUMN) > ON_TIME_LIMIT).alias("late_records"),
    )
    conf = (
        _ROCKSDB_STATE_CONF
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    return _upsert_aggregates(
        slots_df, ["route", "slot"], output, every, conf, partition_by_day("slot")
    )

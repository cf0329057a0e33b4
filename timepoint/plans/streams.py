"""Queries that run a streaming job until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.sources.tables import table_path
from timepoint.streaming.forecasts import stream_forecasts
from timepoint.streaming.monitors import stream_route_slots, stream_summary
from timepoint.streaming.records import stream_features
from timepoint.workspace import new_scratch_path


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally, appending rows as raw records arrive."""
    return stream_features(
        spark, table_path(data_dir, "stop_records"), new_scratch_path(spark, "features")
    )


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts per collection period and lateness bucket from a stream of CSV lines."""
    return stream_summary(
        spark,
        table_path(data_dir, "stop_csv_lines"),
        new_scratch_path(spark, "summary"),
    )


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness per route and 15-minute window of scheduled time, including all late-arriving rows."""
    return stream_route_slots(
        spark,
        table_path(data_dir, "stop_records"),
        new_scratch_path(spark, "route-slots"),
    )


def stream_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an untrained baseline forecast per item, handling out-of-order stop events."""
    return stream_forecasts(
        spark,
        table_path(data_dir, "labelled_stops"),
        new_scratch_path(spark, "forecasts"),
    )

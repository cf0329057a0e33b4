"""Read and write the feature table, and read prepared stop calls from other supported formats."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.operators.columns import lowercase_names, tag_source
from timepoint.sources.csv_files import read_csv
from timepoint.workspace import materialize, session_settings

FileFormat = Literal["parquet", "csv"]

# A task that writes more periods than this closes its files and falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 32


def _write_by_period(
    features_df: DataFrame, path: str, overwrite_mode: Literal["static", "dynamic"]
) -> None:
    """Write partitioned by period, using concurrent writers to avoid Spark's default per-task buffering and sort."""
    writer = features_df.select(schemas.FEATURES.names).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    with session_settings(
        features_df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_WRITERS)},
    ):
        writer.parquet(path, mode="overwrite", partitionBy="dataset")


def write_features(features_df: DataFrame, path: str) -> None:
    """Overwrite the whole table. Each task writes its own files, so a large period is not a bottleneck."""
    _write_by_period(features_df, path, "static")


def overwrite_period(features_df: DataFrame, path: str, dataset: str) -> None:
    """Overwrite one period's partition with ``features_df``, leaving the other partitions untouched.

    The partition's existing files are kept until the new ones are fully written.
    """
    period_df = tag_source(features_df, dataset)
    _write_by_period(period_df, path, "dynamic")
    if period_df.isEmpty():
        existing_df = read_features(period_df.sparkSession, path).filter(
            F.col("dataset") == dataset
        )
        if not existing_df.isEmpty():
            raise ValueError(
                f"The new load of {dataset!r} has no records; the stored ones were kept."
            )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table. Filters on ``dataset`` use partition pruning."""
    features_df = spark.read.schema(schemas.FEATURES).parquet(path)
    # Empty partition values are read back as null. Labels are never null, so restore the empty string.
    return features_df.withColumn("dataset", F.coalesce("dataset", F.lit(""))).select(
        schemas.FEATURES.names
    )


def read_stop_calls(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read prepared stop calls from any Parquet export, or from the full or sampled CSV feature table."""
    if file_format == "csv":
        return read_csv(spark, path, schemas.FEATURES)
    if file_format == "parquet":
        return lowercase_names(spark.read.parquet(path))
    raise ValueError(f"file_format must be 'parquet' or 'csv', not {file_format!r}")


def select_with_row_id(calls_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and a unique ``row_id``. Generated IDs are materialized to keep them stable across actions."""
    if "row_id" in calls_df.columns:
        return calls_df.select("row_id", *columns)
    return materialize(
        calls_df.select(F.monotonically_increasing_id().alias("row_id"), *columns)
    )

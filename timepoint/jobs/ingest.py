"""Ingestion jobs: load raw files into a typed table and quarantine the rows that fail validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.validation import failing_records, rule_summary
from timepoint.sources.deliveries import read_deliveries
from timepoint.sources.tables import read_with_schema
from timepoint.workspace import session_settings, overwrite_table

# Approximate number of full records that a task holds in memory during duplicate detection.
_RECORDS_PER_TASK = 250_000


def ingest(
    spark: SparkSession, raw: str, output: str, periods: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the raw CSV files into ``stop_records``, a single typed Parquet table labelled by dataset."""
    return overwrite_table(
        read_deliveries(spark, raw, periods), f"{output}/stop_records"
    )


def _partition_settings_by_row_count(raw: DataFrame) -> dict[str, str]:
    """Return configs that size scan and shuffle partitions by row count, without lowering the session's values.

    Spark sizes scan partitions by bytes on disk, but records are roughly 30 times larger in memory.
    A row group is still read by a single task.
    """
    spark = raw.sparkSession
    num_partitions = -(-raw.count() // _RECORDS_PER_TASK)
    default_parallelism = spark.sparkContext.defaultParallelism
    config_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    return {
        key: str(num_partitions)
        for key in config_keys
        if num_partitions > int(spark.conf.get(key) or default_parallelism)
    }


def validate(spark: SparkSession, records: str, weeks: str, output: str) -> DataFrame:
    """Write stop records that fail validation to ``quarantine``, and return failure counts per dataset and rule."""
    raw_df = read_with_schema(spark, records, "stop_records")
    with session_settings(spark, _partition_settings_by_row_count(raw_df)):
        invalid_df = overwrite_table(
            failing_records(raw_df, read_with_schema(spark, weeks, "collection_weeks")),
            f"{output}/quarantine",
        )
    return rule_summary(raw_df, invalid_df)

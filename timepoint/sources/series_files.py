"""Read and write packed series: Parquet for forecasters, and human-readable CSV with the array as a string."""

from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas
from timepoint.functions.text import format_number_list
from timepoint.sources.csv_files import read_csv, write_csv
from timepoint.sources.feature_store import FileFormat
from timepoint.sources.tables import read_with_schema
from timepoint.workspace import materialize, overwrite_table

# Spark decodes up to 4,096 rows of a row group at once. Gap-filled series compress so well that a
# default-sized row group would hold that many rows, which take hundreds of megabytes once decoded.
SERIES_PER_ROW_GROUP = 256
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": SERIES_PER_ROW_GROUP}


def materialize_series(series_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with one series per row so that downstream steps can reuse it."""
    return materialize(series_df, options=_ROW_GROUP_OPTIONS)


def write_series_parquet(series_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``item_id, start, target, freq`` and return the written rows."""
    return overwrite_table(
        series_df.select(schemas.SERIES.names), path, options=_ROW_GROUP_OPTIONS
    )


def write_series_csv(series_df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory of series, formatting ``target`` like ``[1.0, 2.5]``. It may already be such a string."""
    write_csv(
        series_df.select(schemas.SERIES.names).withColumn(
            "target", format_number_list("target")
        ),
        path,
    )


def read_series_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read packed series. ``row_id`` is null for files that don't have that column."""
    return read_with_schema(spark, path, "packed_series", optional=["row_id"])


def read_series_text(
    spark: SparkSession, path: str, file_format: FileFormat = "csv"
) -> DataFrame:
    """Read series as unparsed strings, from CSV or from a Parquet table with a ``row_id`` column."""
    if file_format == "csv":
        return read_csv(spark, path, schemas.SERIES_CSV)
    if file_format == "parquet":
        return read_with_schema(spark, path, "series_text")
    raise ValueError(f"file_format must be 'parquet' or 'csv', not {file_format!r}")

"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(
    spark: SparkSession, path: str, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet files from any path using the named table's schema.

    Only ``optional`` columns may be missing. Spark reads missing columns as null, so without this
    check a job given the wrong path would overwrite its outputs with empty results.
    """
    schema = schemas.TABLE_SCHEMAS[table_name]
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    if missing_columns := [
        column
        for column in schema.names
        if column not in actual_columns and column not in optional
    ]:
        raise ValueError(
            f"{path} does not hold {table_name}: it has no {', '.join(missing_columns)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )

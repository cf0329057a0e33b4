"""Writers for CSV and text job output, and readers that round-trip every value losslessly."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from timepoint.workspace import run_concurrently

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
# Values may contain newlines, so files are not splittable, and schema inference adds files to a task until it exceeds
# its target size. With typical values, a file of this size is a small fraction of that target at any column count.
_CELLS_PER_FILE = 2_500_000
# Spark reads a quoted empty string as null unless nullValue is overridden, so use a sentinel that never occurs in data.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite a CSV directory. Nulls become empty fields, empty strings become ``""``, and whitespace is preserved.

    Leave ``files`` unset for large tables: a fixed number of files requires a shuffle.
    """
    if files is None:
        writer = df.write.option(
            "maxRecordsPerFile", -(-_CELLS_PER_FILE // len(df.columns))
        )
    else:
        writer = df.repartition(files).write
    writer.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, mode="overwrite")


def write_csv_tables(
    tables: Mapping[str, DataFrame], output_dir: str, files: int | None = None
) -> None:
    """Write the tables concurrently, each to a CSV directory of the same name under ``output_dir``."""
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}", files)
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any value that doesn't match the schema."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.csv(path, schema)


def read_csv_columns(
    spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Read only the given columns, in file order. The other columns are pruned without being parsed."""
    unknown_columns = set(columns) - set(schema.names)
    if unknown_columns:
        raise ValueError(f"The files have no columns named {sorted(unknown_columns)}")
    return read_csv(spark, path, schema).select(
        [name for name in schema.names if name in columns]
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which costs an extra pass. Codes like ``007`` become numbers."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, inferSchema=True
    )


def materialize_csv(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write a DataFrame as CSV and read it back to avoid recomputing it."""
    write_csv(df, path, files)
    return read_csv(df.sparkSession, path, df.schema)

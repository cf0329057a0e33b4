"""Readers for raw stop records: CSV files with a header and 25 fields mapped by position.

Deliveries arrive either as CSV files or as a line archive, a table with one row per line of each
file (``dataset``, ``line_no``, ``line_text``). Both formats produce the same records.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from timepoint import schemas
from timepoint.functions.text import SERVICE_DATE_FORMAT, parse_decimal, parse_integer
from timepoint.operators.columns import tag_source, union_all
from timepoint.sources.tables import read_with_schema

# Quotes inside quoted fields are escaped by doubling, so a backslash is a literal character.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Lines never contain a carriage return, so with these options the CSV reader only drops headers and blank lines.
_WHOLE_LINE_OPTIONS = {"header": True, "sep": ",\r", "quote": "\r", "escape": "\r"}
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'
# Spark's CSV parser fails on a line with more fields than this.
_MAX_CELLS = 20_480


def _cast_field(field: StructField, date_format: str) -> Column:
    match field.dataType:
        case DateType():
            return F.try_to_date(field.name, date_format)
        case IntegralType():
            return parse_integer(field.name, field.dataType)
        case DoubleType():
            return parse_decimal(field.name)
        case _:
            return F.col(field.name).try_cast(field.dataType)


def _cast_to_schema(
    df: DataFrame, schema: StructType, date_format: str = SERVICE_DATE_FORMAT
) -> DataFrame:
    # Spark's built-in CSV type conversion is too lenient: for example, it parses "NaN" and "1d" as numbers.
    return df.withColumns(
        {field.name: _cast_field(field, date_format) for field in schema}
    )


def _parse_csv_line(line_col: str, schema: StructType) -> Column:
    """Parse a line's leading fields into string columns, first truncating lines that could exceed the field limit."""
    leading_fields = F.regexp_substr(
        line_col, F.lit(rf"\A(?:{_CELL_PATTERN},){{{len(schema)}}}")
    )
    bounded_line = F.coalesce(
        F.when(F.octet_length(line_col) >= _MAX_CELLS - 1, leading_fields), line_col
    )
    # Wrap in a generator so the line is parsed once; a plain column would be re-parsed for each downstream filter.
    return F.inline(
        F.array(
            F.from_csv(
                bounded_line,
                schemas.to_string_schema(schema).simpleString(),
                _CSV_OPTIONS,
            )
        )
    )


def read_csv_typed(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType = schemas.RAW_STOP_RECORDS,
    date_format: str = SERVICE_DATE_FORMAT,
) -> DataFrame:
    """Read or stream CSV files with an explicit schema, ignoring the header's column names.

    Blank lines are skipped and extra fields are ignored. An empty, missing or malformed field becomes
    null without affecting the rest of the row.
    """
    lines_df = reader.options(**_WHOLE_LINE_OPTIONS).csv(path, "line_text string")
    return _cast_to_schema(
        lines_df.select(_parse_csv_line("line_text", schema)), schema, date_format
    )


def read_periods(
    reader: DataFrameReader | DataStreamReader,
    raw_path: str,
    periods: Mapping[str, str],
) -> DataFrame:
    """Read and union stop records tagged by period, each from a CSV file, directory or glob under ``raw_path``."""
    return union_all(
        tag_source(read_csv_typed(reader, f"{raw_path}/{pattern}"), label)
        for label, pattern in periods.items()
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split archived lines into 25 string columns plus ``dataset``, skipping headers and blank lines."""
    data_lines_df = lines_df.filter(
        (F.col("line_no") != 1) & F.col("line_text").rlike(r"\S")
    )
    return data_lines_df.select(
        _parse_csv_line("line_text", schemas.RAW_STOP_RECORDS), "dataset"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming line archive into typed stop records tagged with ``dataset``."""
    return _cast_to_schema(split_lines(lines_df), schemas.RAW_STOP_RECORDS)


def read_deliveries(
    spark: SparkSession, raw_path: str, periods: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all deliveries into one DataFrame of stop records tagged with ``dataset``.

    ``periods`` maps each label to its CSV file, directory or glob under ``raw_path``.
    If it is omitted, ``raw_path`` is read as a line archive.
    """
    if periods is None:
        return parse_lines(read_with_schema(spark, raw_path, "stop_csv_lines"))
    return (
        read_periods(spark.read, raw_path, periods)
        if periods
        else spark.createDataFrame([], schemas.STOP_RECORDS)
    )

"""Projections, filters and unions shared by the other operators."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from timepoint.functions.common import ColumnOrName
from timepoint.functions.text import clean_text
from timepoint.functions.weighted import RECORD_COUNT_COLUMN

MAX_BROADCAST_ROWS = 200_000


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    return df.toDF(*(name.lower() for name in df.columns))


def columns_of_type(
    df: DataFrame,
    data_type: type[DataType] | tuple[type[DataType], ...],
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the names of columns of a given type, such as ``StringType`` or ``NumericType``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the given columns is null or NaN."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    conditions = [f"`{name}` IS NOT NULL" for name in columns]
    conditions += [f"NOT isnan(`{name}`)" for name in columns if name in float_columns]
    return F.expr(" AND ".join(conditions) or "true")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    Unlike with ``dropna``, the predicates are pushed down to the Parquet reader.
    """
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def normalize_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Trim and lowercase every string column not listed in ``exclude``."""
    return df.withColumns(
        {name: clean_text(name) for name in columns_of_type(df, StringType, exclude)}
    )


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Add a ``dataset`` column identifying the source collection period."""
    return df.withColumn("dataset", F.lit(label))


def iter_period_labels(df: DataFrame) -> Iterator[str]:
    """Lazily iterate over the distinct collection period labels in sorted order."""
    return (
        row.dataset
        for row in df.select("dataset").distinct().orderBy("dataset").toLocalIterator()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most ``max_rows`` rows. Triggers a count."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def frequency_table(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``records``."""
    return df.groupBy(*columns).agg(F.count("*").alias(RECORD_COUNT_COLUMN))


def aggregate_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and add a grand total row, which has null keys and ``overall`` set to true.

    Unlike with a rollup, the total row is present even for empty input. Pass pre-aggregated rows.
    """
    grouped_df = df.groupBy(*keys).agg(*aggregates).withColumn("overall", F.lit(False))
    total_df = df.agg(*aggregates).withColumn("overall", F.lit(True))
    return grouped_df.unionByName(total_df, allowMissingColumns=True)

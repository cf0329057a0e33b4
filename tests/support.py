"""Helpers for building small tables and comparing results."""

import csv
import io
import re
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from timepoint import schemas


def make_arrow_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(
    directory: Path, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> str:
    """Write the rows to ``<directory>/<table_name>.parquet`` and return the file path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), directory / f"{table_name}.parquet"
    )
    return str(directory / f"{table_name}.parquet")


def write_raw_csv_files(data_dir: str, output_dir: Path) -> dict[str, str]:
    """Rebuild the raw CSV files from ``stop_csv_lines`` and return a mapping of dataset to file name."""
    sql = "SELECT dataset, file_name, list(line_text ORDER BY line_no) FROM stop_csv_lines GROUP BY ALL"
    files = to_sorted_rows(run_sql(sql, data_dir))
    for _, file_name, lines in files:
        (output_dir / file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return {dataset: file_name for dataset, file_name, _ in files}


def read_text_folder(directory: Path) -> list[str]:
    """Read the lines of all part files in the directory, in file name order."""
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_csv_folder(directory: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files in the directory using Python's ``csv`` module."""
    rows = []
    for part in sorted(directory.glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under the directory, to check that none was rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Run the query and return the largest shuffle row count in its final plan, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'"
                )
        return pa.table(connection.sql(sql))


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the rounded float columns. List columns are not used as sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_columns = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 5)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table({str(index): key for index, key in enumerate(sort_keys)})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted ascending with nulls last."""
    return list(zip(*(column.to_pylist() for column in _sort_table(table).columns)))


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name}"
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"type of {name}"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        assert actual.equals(
            expected
        ), f"{name}: {actual.combine_chunks().diff(expected.combine_chunks())}"


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within ``tolerance``."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)

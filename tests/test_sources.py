"""Read/write round-trip tests for data sources. Edge-case and malformed values are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    get_file_mtimes,
    make_dataframe,
    read_csv_folder,
    to_sorted_rows,
    run_sql,
    write_table,
)
from timepoint import schemas, workspace
from timepoint.cli import QUERIES
from timepoint.operators.windows import parse_series
from timepoint.plans.preparation import handoff_type_drift
from timepoint.plans.preparation_sql import TYPED_DELIVERIES
from timepoint.sources import csv_files, series_files
from timepoint.sources.deliveries import read_deliveries
from timepoint.sources.upsert_table import UpsertTable, partition_by_day
from timepoint.workspace import create_small_df


def test_delivered_files_match_archived_lines(spark, awkward_dir, delivered_files):
    assert_same_table(
        read_deliveries(spark, *delivered_files), run_sql(TYPED_DELIVERIES, awkward_dir)
    )


@pytest.mark.parametrize("files", [None, 2])
def test_csv_round_trip_preserves_values(spark, tmp_path, files):
    strings = [None, "", " ", "007", " a\t", "\xa0é", "a,b", '"', '""', 'a "b" ']
    strings += ["a\\", '\\"', "#", "a\nb", "a\r\nb", "\r", "\\N"]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1500, 1, 1, 0, 0, 1, 123456),
        datetime(9999, 12, 31),
        None,
    ]
    rows = [
        (text, i, timestamps[i % 4], date(1500 + 50 * i, 3, 1), i / 7, text)
        for i, text in enumerate(strings)
    ]
    df = create_small_df(
        spark,
        [*rows, (None,) * 6],
        "a string, i int, t timestamp_ntz, d date, x double, z string",
    )
    csv_files.write_csv(df.limit(3), str(tmp_path))
    csv_files.write_csv(df, str(tmp_path), files)
    assert to_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path), df.schema)
    ) == to_sorted_rows(df)
    projected_df = csv_files.read_csv_columns(
        spark, str(tmp_path), df.schema, ["z", "i"]
    )
    assert to_sorted_rows(projected_df) == to_sorted_rows(df.select("i", "z"))
    assert files is None or len(list(tmp_path.glob("part-*"))) == files
    with pytest.raises(ValueError, match="typo"):
        csv_files.read_csv_columns(spark, str(tmp_path), df.schema, ["typo"])


def test_csv_file_count_scales_with_table_width(spark, tmp_path):
    narrow_df = spark.range(150_000, numPartitions=1)
    wide_df = narrow_df.withColumns(
        {f"plus_{i}": narrow_df.id + i for i in range(1, 20)}
    )
    for name, df, expected_file_count in (
        ("narrow", narrow_df, 1),
        ("wide", wide_df, 2),
    ):
        csv_files.write_csv(df, str(tmp_path / name))
        assert len(list((tmp_path / name).glob("part-*"))) == expected_file_count
        assert_same_table(
            csv_files.read_csv(spark, str(tmp_path / name), df.schema), df
        )


def test_schema_inference_parses_codes_as_numbers(spark, tmp_path):
    (tmp_path / "calls.csv").write_text("route,lateness\n007,1.5\n")
    assert csv_files.read_csv_inferred(spark, str(tmp_path)).collect() == [(7, 1.5)]


def test_type_drift_reports_values_changed_by_schema_inference(spark, tmp_path):
    rows = [
        {"row_id": 1, "route": "007", "suburb": "hub"},
        {"row_id": 2**40, "route": "900", "suburb": ""},
    ]
    write_table(tmp_path, "labelled_stops", rows)
    drift = {
        name: rest for name, *rest in handoff_type_drift(spark, str(tmp_path)).collect()
    }
    assert set(drift) == set(schemas.LABELLED_STOPS.names)
    assert drift["row_id"] == ["bigint", "bigint", 2, 0]
    assert drift["route"] == ["string", "int", 2, 1]
    assert drift["suburb"] == ["string", "string", 2, 1]
    assert drift["lateness_minutes"] == ["double", "string", 0, 0]


def test_series_round_trip_through_csv_and_parquet(spark, tmp_path):
    row = {
        "item_id": "007_åby, north",
        "start": "2024-03-10 02:30:00",
        "target": [1 / 3, -1e-9],
        "freq": "15min",
    }
    series = make_dataframe(spark, "packed_series", [row])
    series_files.write_series_csv(series, str(tmp_path / "text"))
    series_files.write_series_parquet(series, str(tmp_path / "packed"))
    assert (
        read_csv_folder(tmp_path / "text")[0]["target"]
        == "[0.3333333333333333, -1.0E-9]"
    )
    parsed_df = parse_series(
        series_files.read_series_text(spark, str(tmp_path / "text"))
    )
    for loaded_df in (
        parsed_df,
        series_files.read_series_parquet(spark, str(tmp_path / "packed")),
    ):
        assert loaded_df.select(schemas.SERIES.names).first().asDict() == row


def test_series_parquet_limits_row_group_size(spark, tmp_path):
    limit = series_files.SERIES_PER_ROW_GROUP
    constant_series = make_dataframe(
        spark, "packed_series", [{"target": [0.0] * 100}] * (2 * limit + 1)
    ).coalesce(1)
    series_files.write_series_parquet(constant_series, str(tmp_path))
    (metadata,) = map(pq.read_metadata, tmp_path.glob("part-*"))
    assert [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)] == [
        limit,
        limit,
        1,
    ]


def test_upsert_replaces_rows_and_compacts_partitions_over_max_layers(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], max_layers=2)
    assert table.read().isEmpty()
    for rows in (
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, 3)],
        [("b", None)],
    ):
        table.upsert(create_small_df(spark, rows, schema))
    assert dict(table.read().collect()) == {"a": 2, "b": None, None: 3}
    assert dict(table.read(before=3).collect()) == {"a": 2, "b": 2, None: 3}
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "0000000002-merged",
        "0000000003",
    }


def test_repeated_upserts_skip_other_partitions_and_keep_storage_bounded(
    spark, tmp_path
):
    schema = "slot timestamp_ntz, value int"
    day1_slot = datetime(2024, 11, 18, 23, 45)
    day2_slot = day1_slot + timedelta(minutes=15)
    table = UpsertTable(
        spark, str(tmp_path), schema, ["slot"], partition_by_day("slot"), max_layers=8
    )
    table.upsert(create_small_df(spark, [(day1_slot, -1)], schema))
    day1_mtimes = get_file_mtimes(tmp_path)
    for value in range(40):
        table.upsert(create_small_df(spark, [(day2_slot, value)], schema))
        assert len(list(tmp_path.iterdir())) <= 12
    assert dict(table.read().collect()) == {day1_slot: -1, day2_slot: 39}
    assert (
        day1_mtimes.items() <= get_file_mtimes(tmp_path).items()
        and not table.superseded()
    )


def test_superseded_layers_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for value in range(4):
        table = UpsertTable(
            spark, str(tmp_path), "key int, value int", ["key"], max_layers=2
        )
        table.upsert(create_small_df(spark, [(1, value)], "key int, value int"))
    assert table.superseded() == ["0000000000", "0000000001"]


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(create_small_df(spark, [("a", 1)], schema))
    create_small_df(spark, [("half-written", 0)], schema).write.parquet(
        str(tmp_path / "0000000001" / "_part=0")
    )
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(create_small_df(spark, [("b", 2)], schema))
    assert dict(table.read().collect()) == {"a": 1, "b": 2}


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_checkpoint_dir():
    assert (
        workspace.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert workspace.get_shared_dir(make_fake_session("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_dir(make_fake_session(master, {}))


def test_materialize_writes_to_shared_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    materialized_df = workspace.materialize(spark.range(3))
    output_df = workspace.overwrite_table(spark.range(3), str(tmp_path))
    staging_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    assert staging_dir.exists()
    workspace.release_materialized(materialized_df)
    with pytest.raises(KeyError):
        workspace.release_materialized(output_df)
    assert not staging_dir.exists() and output_df.count() == 3


def test_extra_csv_fields_are_ignored(spark, tmp_path):
    valid_line = (
        '18/NOV/24,"a, ""b"" c",' + "," * 9 + "08:00,08:03," + "," * 11 + "last"
    )
    lines = [
        "header" + "," * 21_000,
        valid_line + ",extra" * 21_000,
        "," * 21_000,
        valid_line,
    ]
    (tmp_path / "wide.csv").write_text("\n".join(lines))
    rows = [
        {"dataset": "d", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    archive = write_table(tmp_path, "stop_csv_lines", rows)
    for records_df in (
        read_deliveries(spark, archive),
        read_deliveries(spark, str(tmp_path), {"d": "wide.csv"}),
    ):
        actual = to_sorted_rows(
            records_df.select("route", "actual_time", "capacity_bucket")
        )
        assert actual == [('a, "b" c', "08:03", "last")] * 2 + [(None, None, None)]
    assert QUERIES["build_feature_table"](spark, str(tmp_path)).first() == (
        "total",
        "all",
        2,
    )
    assert (
        QUERIES["infer_csv_types"](spark, str(tmp_path)).filter("filled = 2").count()
        == 5
    )

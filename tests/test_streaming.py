"""Test that streaming jobs match the batch result regardless of arrival order and restarts."""

import shutil
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_same_table, run_sql
from timepoint.plans import streams_sql
from timepoint.regression.diagnostics import residuals
from timepoint.regression.features import LATENESS_FEATURES, prepare_model_rows
from timepoint.regression.training import fit_linear
from timepoint.sources.tables import read_table, table_path
from timepoint.streaming import runner
from timepoint.streaming.forecasts import stream_forecasts
from timepoint.streaming.monitors import stream_route_slots, stream_summary
from timepoint.streaming.records import stream_features, stream_scores


def run_with_restarts(job, spark, table_file, work_dir):
    """Feed a table to the job as three shuffled files, one per run, deleting the second run's commit."""
    table = pq.read_table(table_file)
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "output"
    input_dir.mkdir()
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
        result = job(spark, source=str(input_dir), output=str(output_dir))
        if batch_id == 1:
            # Simulate a crash between writing the batch and committing it, so the next run must replay it.
            for name in ("1", ".1.crc"):
                (output_dir / "checkpoint" / "commits" / name).unlink()
    return result


@pytest.mark.parametrize(
    ("job", "table", "sql", "tables"),
    [
        (stream_features, "stop_records", streams_sql.FEATURE_TABLE, "awkward_dir"),
        (stream_summary, "stop_csv_lines", streams_sql.BUCKET_COUNTS, "awkward_dir"),
        (stream_route_slots, "stop_records", streams_sql.ROUTE_SLOTS, "awkward_dir"),
        (
            stream_forecasts,
            "labelled_stops",
            streams_sql.LATEST_FORECASTS,
            "sample_dir",
        ),
    ],
    ids=["features", "summary", "route slots", "forecasts"],
)
def test_restarts_and_replays_are_idempotent(
    spark, request, tmp_path, job, table, sql, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        run_with_restarts(job, spark, table_path(data_dir, table), tmp_path),
        run_sql(sql, data_dir),
    )


def test_delivered_csv_files_are_counted_incrementally(
    spark, awkward_dir, delivered_files, tmp_path
):
    delivery_dir, files = delivered_files
    periods = {label: f"period-{i}" for i, label in enumerate(files)}
    for period_dir in periods.values():
        (tmp_path / period_dir).mkdir()
    for batch_labels in (["november"], set(files) - {"november"}):
        for label in batch_labels:
            shutil.copy(f"{delivery_dir}/{files[label]}", tmp_path / periods[label])
        counts_df = stream_summary(
            spark, str(tmp_path), str(tmp_path / "output"), periods=periods
        )
    assert_same_table(counts_df, run_sql(streams_sql.BUCKET_COUNTS, awkward_dir))


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    read_table(spark, awkward_dir, "stop_csv_lines").repartition(3).write.parquet(
        str(tmp_path / "inbox")
    )
    original_conf = spark.conf.getAll
    counts_df = stream_summary(spark, str(tmp_path / "inbox"), str(tmp_path))
    assert_same_table(counts_df, run_sql(streams_sql.BUCKET_COUNTS, awkward_dir))
    assert len(list((tmp_path / "table").iterdir())) == 3
    assert spark.conf.getAll == original_conf


def test_scores_are_appended_exactly_once_using_model_week_start(
    spark, awkward_dir, tmp_path
):
    stops_df = read_table(spark, awkward_dir, "labelled_stops")
    spec = replace(LATENESS_FEATURES, week_start="mon")
    model = fit_linear(prepare_model_rows(stops_df, spec), spec, 0.001)
    model.save(str(tmp_path / "model"))
    job = partial(stream_scores, model=str(tmp_path / "model"))
    streamed_df = run_with_restarts(
        job, spark, table_path(awkward_dir, "labelled_stops"), tmp_path
    )
    assert_same_table(
        streamed_df,
        residuals(
            model,
            prepare_model_rows(stops_df, spec, labelled=False),
            ["row_id", "dataset"],
        ),
    )


def test_late_arriving_records_are_never_dropped(spark, tmp_path):
    def make_record(day):
        return {
            "calendar_date": date(2024, 11, day),
            "timetable_time": "08:00",
            "actual_time": "08:02",
            "dataset": "d",
        }

    (tmp_path / "inbox").mkdir()
    for batch_id in range(2):
        pq.write_table(
            make_arrow_table("stop_records", [make_record(1), make_record(20)]),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        slots_df = stream_route_slots(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output")
        )
    assert {row.slot.day: row.records for row in slots_df.collect()} == {1: 2, 20: 2}


def test_stream_continues_after_line_with_too_many_fields(spark, tmp_path):
    line = "18/NOV/24" + "," * 11 + "08:00,08:00"
    (tmp_path / "inbox").mkdir()
    for batch_id, text in enumerate([line + "," * 21_000, line]):
        (tmp_path / "inbox" / f"{batch_id}.csv").write_text(f"header\n{text}\n")
        counts_df = stream_summary(
            spark, str(tmp_path), str(tmp_path / "output"), periods={"d": "inbox"}
        )
    assert counts_df.collect() == [("d", "On Time", 2, 1.0)]

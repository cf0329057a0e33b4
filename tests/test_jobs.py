"""Tests for batch job outputs and rerun behavior."""

import shutil
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    get_file_mtimes,
    read_csv_folder,
    read_text_folder,
    run_sql,
    write_table,
)
from timepoint import schemas
from timepoint.forecasting.forecaster import BatchForecaster, ContextQuantileForecaster
from timepoint.jobs import end_to_end
from timepoint.jobs.evaluation import backtest_forecasters, evaluate
from timepoint.jobs.explore import explore
from timepoint.jobs.features import build_features, load_period
from timepoint.jobs.forecast import forecast_next_calls, forecast_series
from timepoint.jobs.ingest import ingest, validate
from timepoint.jobs.series import build_series, merge_slots
from timepoint.operators.validation import failing_records
from timepoint.plans import exploration_sql, forecasts_sql, preparation_sql, series_sql
from timepoint.sources.feature_store import read_features
from timepoint.sources.folders import Folder
from timepoint.sources.tables import table_path


def test_ingest_rerun_overwrites_only_its_table(spark, delivered_files, tmp_path):
    raw, periods = delivered_files
    (tmp_path / "notes.txt").write_text("not the job's")
    first_count, second_count = (
        ingest(spark, raw, str(tmp_path), periods).count() for _ in range(2)
    )
    assert (
        first_count == second_count == len(pd.read_parquet(tmp_path / "stop_records"))
    )
    assert (tmp_path / "notes.txt").exists()


def test_quarantine_lists_failed_rules(spark, tmp_path):
    valid = {
        "calendar_date": date(2024, 11, 18),
        "timetable_time": "08:00",
        "actual_time": "08:01",
        "dataset": "d",
    }
    invalid = valid | {"route": "bad", "actual_time": "8:01", "calendar_date": None}
    rows = [
        valid | {"route": "fine"},
        *[valid | {"route": "thrice"}] * 3,
        invalid,
        invalid,
    ]
    records_path = write_table(tmp_path, "stop_records", rows)
    validate(
        spark,
        records_path,
        write_table(tmp_path, "collection_weeks", []),
        str(tmp_path),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "route", "broken_rules", "copies"
    )
    assert sorted(quarantined_df.collect()) == [
        ("bad", ["no_date", "bad_actual_time"], 1),
        ("bad", ["no_date", "bad_actual_time", "repeated"], 1),
        ("thrice", ["repeated"], 2),
    ]


def test_validation_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    valid = {
        "calendar_date": date(2024, 11, 18),
        "timetable_time": "08:00",
        "actual_time": "08:01",
        "dataset": "d",
    }
    n_files = 2 * spark.sparkContext.defaultParallelism
    file_rows = 250_000
    partition_sizes = []
    first_file = write_table(tmp_path / "records", "stop_records", [valid] * file_rows)
    for i in range(1, n_files):
        shutil.copy(first_file, tmp_path / "records" / f"{i}.parquet")

    def failing_records_spy(raw, weeks):
        partition_sizes.extend(
            size for _, size in raw.groupBy(F.spark_partition_id()).count().collect()
        )
        return failing_records(raw, weeks)

    monkeypatch.setattr("timepoint.jobs.ingest.failing_records", failing_records_spy)
    original_conf = spark.conf.getAll
    summary = validate(
        spark,
        str(tmp_path / "records"),
        write_table(tmp_path, "collection_weeks", []),
        str(tmp_path),
    )
    assert partition_sizes == [file_rows] * n_files
    assert summary.where("failed > 0").collect() == [
        ("d", "repeated", n_files * file_rows, n_files * file_rows - 1)
    ]
    assert spark.conf.getAll == original_conf


def test_build_features_overwrites_table_and_samples(
    spark, awkward_dir, delivered_files, tmp_path
):
    raw, periods = delivered_files
    samples = []
    for _ in range(2):
        summary = build_features(
            spark, raw, str(tmp_path), periods, sample_sizes=[100, 10_000]
        )
        samples.append(read_csv_folder(tmp_path / "sample_100"))
    assert_same_table(
        summary, run_sql(preparation_sql.FEATURE_TABLE_SUMMARY, awkward_dir)
    )
    features = read_csv_folder(tmp_path / "features")
    assert list(features[0]) == schemas.FEATURES.names
    assert (
        len(features)
        == summary.first().records
        == len(read_csv_folder(tmp_path / "sample_10000"))
    )
    assert 60 < len(samples[0]) < 140 and all(row in features for row in samples[0])
    assert sorted(map(str, samples[0])) == sorted(map(str, samples[1]))


def test_load_period_overwrites_only_target_partition(spark, tmp_path):
    def write_batch(name, **row_counts):
        rows = [
            {"dataset": dataset, "actual_time": "08:00"}
            for dataset, n in row_counts.items()
            for _ in range(n)
        ]
        return write_table(tmp_path / name, "stop_records", rows)

    table_dir = str(tmp_path / "table")
    first_batch = write_batch("first", november=2, december=3)
    for dataset in ("november", "december"):
        load_period(spark, first_batch, table_dir, dataset)
    november_mtimes = get_file_mtimes(tmp_path / "table" / "dataset=november")
    load_period(
        spark, write_batch("corrected", november=9, december=1), table_dir, "december"
    )
    with pytest.raises(ValueError, match="no records"):
        load_period(spark, write_batch("wrong file", november=9), table_dir, "december")
    assert dict(
        read_features(spark, table_dir).groupBy("dataset").count().collect()
    ) == {"november": 2, "december": 1}
    assert get_file_mtimes(tmp_path / "table" / "dataset=november") == november_mtimes


def test_explore_writes_all_tables_and_charts(spark, awkward_dir, tmp_path):
    overview = explore(spark, table_path(awkward_dir, "labelled_stops"), str(tmp_path))
    for section, count in overview.groupBy("section").count().collect():
        positions = [
            int(row["position"])
            for row in read_csv_folder(tmp_path / "tables" / section)
        ]
        assert positions == list(range(1, count + 1))
    assert [
        row["name"] for row in read_csv_folder(tmp_path / "schema")
    ] == schemas.LABELLED_STOPS.names
    suburbs = run_sql(
        "SELECT avg(lateness_minutes) AS mean FROM labelled_stops GROUP BY suburb",
        awkward_dir,
    )["mean"]
    means = [
        float(row["avg_lateness"])
        for row in read_csv_folder(tmp_path / "tables" / "all_suburbs")
    ]
    assert sorted(means) == pytest.approx(sorted(suburbs.to_pylist()))
    sql_by_chart = {
        "summary_statistics": exploration_sql.SUMMARY_STATISTICS,
        "weekday": exploration_sql.WEEKDAY_PROFILE,
        "weekday_minute": exploration_sql.WEEKDAY_MINUTE_PROFILE,
        "histogram": exploration_sql.LATENESS_HISTOGRAM,
        "density": exploration_sql.LATENESS_DENSITY,
        "bus_type_pivot": exploration_sql.BUCKETS_BY_BUS_TYPE,
        "correlations": exploration_sql.CORRELATIONS,
    }
    for name, sql in sql_by_chart.items():
        expected = run_sql(sql, awkward_dir)
        written = run_sql(
            f"SELECT * FROM read_csv('{tmp_path}/charts/{name}/*.csv', all_varchar = true)",
            awkward_dir,
        )
        assert_same_table(
            written.select(expected.column_names).cast(expected.schema), expected
        )


def test_build_series_output_is_valid_forecast_input(spark, awkward_dir, tmp_path):
    result = build_series(
        spark, table_path(awkward_dir, "labelled_stops"), str(tmp_path)
    )
    counts = {
        row["split"]: int(row["series"]) for row in read_csv_folder(tmp_path / "counts")
    }
    assert counts == dict(result.groupBy("split").count().collect())
    for split, count in counts.items():
        assert pd.read_parquet(tmp_path / split).shape == (count, 4)
    forecast_series(spark, str(tmp_path / "all"), str(tmp_path))
    written = read_csv_folder(tmp_path / "forecasts")
    assert len(written) == 12 * sum(counts.values()) and list(written[0]) == [
        "item_id",
        "step",
        "q10",
        "q50",
        "q90",
    ]


def test_merge_slots_is_idempotent(spark, sample_dir, tmp_path, monkeypatch):
    def merge(dataset):
        return merge_slots(
            spark, table_path(sample_dir, "labelled_stops"), str(tmp_path), dataset
        )

    merge("new_year")
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(Folder, "mark_complete", lambda folder: None)
        merge("december")
    for dataset in ("november", "december", "new_year"):
        merged_df = merge(dataset)
    assert_same_table(merged_df, run_sql(series_sql.MERGED_SLOTS, sample_dir))


def test_merging_updated_dataset_matches_full_rebuild(spark, tmp_path):
    def merge(dataset, *calls):
        base = {
            "route_variant": "v",
            "suburb": "s",
            "seated_capacity": 1,
            "standing_capacity": 1,
            "dataset": dataset,
        }
        rows = [
            base
            | {"timetable_time": datetime(2024, 11, day), "lateness_minutes": delay}
            for day, delay in calls
        ]
        source = write_table(tmp_path / str(len(calls)), "labelled_stops", rows)
        return merge_slots(spark, source, str(tmp_path / "slots"), dataset)

    merge("other", (18, 9.0))
    merge("resent", (18, 1.0), (10, 5.0))
    slots = merge("resent", (18, 1.0), (18, 2.0), (19, 7.0)).collect()
    assert {slot.day: aggregates for _, slot, *aggregates in slots} == {
        18: [3, 4.0, 2],
        19: [1, 7.0, 1],
    }


def test_forecast_next_calls_uses_custom_model_and_reports_minutes(spark, tmp_path):
    def load_model():
        def predict_last_value(contexts, horizon):
            means = np.repeat(contexts[:, -1:], horizon, axis=1)
            return np.dstack([means] * 3), means

        return predict_last_value

    base = {"timetable_time": datetime(2024, 11, 18, 8)}
    calls = [
        base | {"row_id": row_id, "lateness_minutes": delay}
        for row_id, delay in ((3, 7.0), (1, 2.0), (2, -4.0))
    ]
    source = write_table(tmp_path, "labelled_stops", calls)
    forecast_next_calls(spark, source, str(tmp_path), model=BatchForecaster(load_model))
    assert read_text_folder(tmp_path / "next_calls") == [
        f"call {step}: 7.0000 minutes" for step in range(1, 13)
    ]


def test_evaluate_writes_one_row_per_model(spark, sample_dir, tmp_path):
    series = table_path(sample_dir, "packed_series")
    paths = table_path(sample_dir, "forecast_paths")
    scores = evaluate(spark, "weekly", series, paths, str(tmp_path)).collect()
    metrics = read_csv_folder(tmp_path / "metrics")
    written = [
        (row["dataset"], row["model"], float(row["MASE"]), float(row["WQL"]))
        for row in metrics
    ]
    assert sorted(written) == sorted(
        ("weekly", row.model, row.mase, row.wql) for row in scores
    )


def test_rolling_backtest_matches_hand_computed_metrics(spark, tmp_path):
    ramp = {
        "row_id": 1,
        "item_id": "a",
        "start": "2024-01-01 00:00:00",
        "freq": "15min",
        "target": [2, 4, 6, 8, 10],
    }
    path = write_table(
        tmp_path, "packed_series", [ramp, ramp | {"row_id": 2, "target": [0] * 9}]
    )
    datasets = [
        {"name": "rolled", "path": path, "horizon": 1, "offset": 2, "rolls": 2},
        {"name": "long", "path": path},
    ]
    backtest_forecasters(spark, datasets, str(tmp_path), context=1)
    scores = {
        row["dataset"]: (row["MASE"], row["WQL"])
        for row in read_csv_folder(tmp_path / "metrics")
    }
    assert scores["long"] == ("", "")
    assert list(map(float, scores["rolled"])) == pytest.approx([1, (2 + 2) / (6 + 8)])


def test_hourly_backtest_uses_daily_seasonality_and_custom_quantile_levels(
    spark, tmp_path
):
    ramp = {
        "row_id": 1,
        "item_id": "a",
        "start": "2024-01-01 00:00:00",
        "freq": "60min",
        "target": list(range(31)),
    }
    datasets = [
        {
            "name": "hourly",
            "path": write_table(tmp_path, "packed_series", [ramp]),
            "horizon": 1,
        }
    ]
    backtest_forecasters(spark, datasets, str(tmp_path), context=1, levels=[0.5, 0.7])
    (row,) = read_csv_folder(tmp_path / "metrics")
    assert (float(row["MASE"]), float(row["WQL"])) == pytest.approx(
        (1 / 24, (0.5 + 0.7) / 30)
    )
    assert row["levels"] == "0.5 0.7"
    with pytest.raises(ValueError, match=r"three gives no quantiles at \[0.7\]"):
        backtest_forecasters(
            spark,
            datasets,
            str(tmp_path),
            {"three": ContextQuantileForecaster()},
            levels=[0.5, 0.7],
        )


def test_restart_skips_completed_stages_and_reruns_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        return end_to_end.records_to_forecasts(
            spark, table_path(awkward_dir, "stop_records"), str(tmp_path)
        )

    def fail_after_partial_write(series, path):
        series.limit(1).write.parquet(path)
        raise InterruptedError

    with monkeypatch.context() as failure_patch, pytest.raises(InterruptedError):
        failure_patch.setattr(
            end_to_end, "write_series_parquet", fail_after_partial_write
        )
        run_pipeline()
    feature_mtimes = get_file_mtimes(tmp_path / "features")
    assert_same_table(
        run_pipeline(), run_sql(forecasts_sql.FORECASTS_FROM_RECORDS, awkward_dir)
    )
    assert get_file_mtimes(tmp_path / "features") == feature_mtimes
    all_mtimes = get_file_mtimes(tmp_path)
    run_pipeline()
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_changed_input_path_reruns_all_stages(spark, awkward_dir, empty_dir, tmp_path):
    for data_dir, is_empty in ((awkward_dir, False), (empty_dir, True)):
        forecasts = end_to_end.records_to_forecasts(
            spark, table_path(data_dir, "stop_records"), str(tmp_path)
        )
        assert forecasts.isEmpty() == is_empty


def test_new_input_file_reruns_all_stages(spark, awkward_dir, empty_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i, data_dir in enumerate((empty_dir, awkward_dir)):
        shutil.copy(
            table_path(data_dir, "stop_records"), tmp_path / "inbox" / f"{i}.parquet"
        )
        forecasts = end_to_end.records_to_forecasts(
            spark, str(tmp_path / "inbox"), str(tmp_path)
        )
    assert_same_table(
        forecasts, run_sql(forecasts_sql.FORECASTS_FROM_RECORDS, awkward_dir)
    )


def test_changed_setting_reruns_affected_and_downstream_stages(
    spark, awkward_dir, tmp_path
):
    def run(**settings):
        end_to_end.records_to_forecasts(
            spark, table_path(awkward_dir, "stop_records"), str(tmp_path), **settings
        )
        return [
            get_file_mtimes(tmp_path / stage)
            for stage in ("features", "series", "forecasts")
        ]

    assert [
        before == after for before, after in zip(run(), run(min_observed_slots=2))
    ] == [True, False, False]


def test_load_period_applies_optional_corrections(spark, awkward_dir, tmp_path):
    records_path = table_path(awkward_dir, "stop_records")
    load_period(
        spark,
        records_path,
        str(tmp_path),
        "december",
        wrap_midnight=True,
        week_start="mon",
    )
    expected = run_sql(
        f"FROM ({preparation_sql.CORRECTED_RECORDS}) WHERE dataset = 'december'",
        awkward_dir,
    )
    assert_same_table(
        read_features(spark, str(tmp_path)), expected.select(schemas.FEATURES.names)
    )


def test_schema_mismatch_raises_before_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="does not hold stop_records.*actual_time"):
        end_to_end.records_to_forecasts(
            spark, table_path(awkward_dir, "labelled_stops"), str(tmp_path)
        )
    assert not get_file_mtimes(tmp_path)

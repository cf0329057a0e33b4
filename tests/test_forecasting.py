"""Tests for forecasters, using NumPy reference implementations, hand-computed scores and held-out series."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, to_sorted_rows, run_sql, write_table
from timepoint.forecasting import pooled, scoring
from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    BatchForecaster,
    ContextQuantileForecaster,
    forecast_quantiles,
)
from timepoint.forecasting.paths import path_quantiles
from timepoint.forecasting.pooled import PooledForecaster
from timepoint.forecasting.saved import load_forecaster
from timepoint.jobs.training import train_forecaster
from timepoint.operators import windows
from timepoint.plans import forecasts, forecasts_sql
from timepoint.plans.shared_sql import DEDUPLICATED_SERIES
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import create_small_df


def load_first_series(data_dir):
    return run_sql(
        f"SELECT * FROM {DEDUPLICATED_SERIES} ORDER BY item_id", data_dir
    ).to_pandas()


def load_held_out_series(data_dir):
    series = load_first_series(data_dir)
    return series[
        (series.start_time > series.start_time.quantile(0.8)) & (series.n > 12)
    ]


def pinball_loss(actual, quantiles):
    error = np.asarray(actual)[..., None] - np.asarray(quantiles)
    return np.maximum(
        np.multiply(QUANTILE_LEVELS, error), np.subtract(QUANTILE_LEVELS, 1) * error
    ).sum()


def baseline_loss(series):
    return sum(
        pinball_loss(values[-12:], np.quantile(values[:-12][-96:], QUANTILE_LEVELS))
        for values in series.target
    )


def assert_beats_baseline(forecast_df, data_dir):
    test_series = load_held_out_series(data_dir)
    predictions = forecast_df.orderBy("item_id", "step").toArrow().to_pandas()
    quantiles = predictions[["q10", "q50", "q90"]].to_numpy()
    assert list(predictions.actual) == [
        value for values in test_series.target for value in values[-12:]
    ]
    assert np.isfinite(quantiles).all() and (np.diff(quantiles) >= 0).all()
    assert (
        0.7 < predictions.actual.between(predictions.q10, predictions.q90).mean() < 0.9
    )
    assert pinball_loss(predictions.actual, quantiles) < 0.95 * baseline_loss(
        test_series
    )


@pytest.fixture
def awkward_windows(spark, awkward_dir):
    return windows.training_windows(
        windows.first_per_item(read_table(spark, awkward_dir, "packed_series"))
    )


def test_custom_model_receives_padded_contexts_in_batches(spark):
    def load_model():
        def predict(contexts, horizon):
            assert len(contexts) <= 2
            means = np.nansum(contexts, axis=1, keepdims=True) + 100 * contexts[
                :, -1:
            ] * np.arange(horizon)
            return means[..., None] + [-1, 0, 1], means

        return predict

    targets = {"long": [9.0, 1.0, 2.0, 3.0], "short": [4.0], "third": [5.0, 5.0]}
    series_df = create_small_df(
        spark, list(targets.items()), "item_id string, target array<double>"
    ).coalesce(1)
    result = forecast_quantiles(
        series_df, BatchForecaster(load_model, batch_size=2), context=3, horizon=2
    )
    assert to_sorted_rows(result.select("item_id", "step", "mean", "q10", "q90")) == [
        (item, step + 1, mean, mean - 1, mean + 1)
        for item, means in {
            "long": [6, 306],
            "short": [4, 404],
            "third": [10, 510],
        }.items()
        for step, mean in enumerate(means)
    ]


def test_scores_match_hand_computed_values(spark):
    rows = [("a", [1.0, 2.0, 4.0, 7.0]), ("flat", [3.0, 3.0])]
    history_df = create_small_df(spark, rows, "item_id string, history array<double>")
    forecast_df = scoring.with_naive_error(history_df).withColumns(
        {
            "model": F.lit("m"),
            "roll": F.lit(0),
            "q10": F.lit(6.0),
            "q50": F.lit(7.0),
            "q90": F.lit(9.0),
        }
    )
    forecast_df = forecast_df.withColumn("actual", F.explode(F.lit([8.0, 10.0])))
    assert to_sorted_rows(scoring.mase_by_item(forecast_df)) == [
        ("m", "a", 1, 2, 2, 1),
        ("m", "flat", 1, 2, 0, None),
    ]
    assert to_sorted_rows(scoring.score_models(forecast_df, QUANTILE_LEVELS)) == [
        ("m", 2, 1, 1, pytest.approx(2 / 15))
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [3, 1000])
def test_path_quantiles_match_reference_sql_within_and_across_tasks(
    spark, awkward_dir, limit
):
    paths_df = read_table(spark, awkward_dir, "forecast_paths").repartition(5)
    result = path_quantiles(paths_df, max_paths_per_task=limit)
    assert_same_table(result, run_sql(forecasts_sql.PATH_QUANTILES, awkward_dir))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_autoregression_matches_numpy_recursive_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series = load_first_series(data_dir)
    examples = np.array(
        [
            [1, *values[i - 12 : i + 1]]
            for values in series.target
            for i in range(12, len(values))
        ]
    )
    x, y = examples[:, :-1], examples[:, -1]
    weights = np.linalg.solve(
        x.T @ x + 0.001 * len(x) * np.diag([0] + [1] * 12), x.T @ y
    )
    expected = {}
    for row in series[series.n >= 12].itertuples():
        values = list(row.target)
        for step in range(1, 13):
            values.append(weights @ [1, *values[-12:]])
            slot = row.start_time + timedelta(minutes=15 * (len(values) - 1))
            expected[row.item_id, step] = (slot, pytest.approx(values[-1], abs=1e-8))
    result = forecasts.autoregressive_forecast(spark, data_dir).collect()
    assert {
        (item, step): (slot, value) for item, step, slot, value in result
    } == expected


def test_autoregression_is_numerically_stable_with_large_offset(spark, tmp_path):
    row = {"row_id": 1, "item_id": "a", "start": "2024-01-01 00:00:00", "freq": "15min"}
    write_table(
        tmp_path, "packed_series", [row | {"target": [1e8 + 0.3, 1e8 - 9.7] * 56}]
    )
    result = (
        forecasts.autoregressive_forecast(spark, str(tmp_path))
        .orderBy("step")
        .collect()
    )
    assert [row.forecast - 1e8 for row in result] == pytest.approx(
        [0.3, -9.7] * 6, abs=1e-3
    )


@pytest.mark.parametrize(("rising", "expected"), [(0.9, 1), (0.1, -1)])
def test_higher_weighted_training_set_dominates_regardless_of_size(
    spark, tmp_path, rising, expected
):
    def write_series(name, last_value, count):
        row = {
            "start": "2024-01-01 00:00:00",
            "freq": "15min",
            "target": [0.0, last_value],
        }
        return write_table(
            tmp_path / name,
            "packed_series",
            [row | {"item_id": str(i)} for i in range(count)],
        )

    source_weights = {
        write_series("up", 1.0, 200): rising,
        write_series("down", -1.0, 800): 1 - rising,
    }
    train_params = {
        "context": 1,
        "horizon": 1,
        "min_past": 1,
        "passes": 3,
        "levels": [0.5],
    }
    result = train_forecaster(
        spark,
        source_weights,
        str(tmp_path),
        write_series("test", 0.0, 1),
        **train_params,
    ).first()
    assert result.q50 == pytest.approx(expected, abs=0.1)


def test_autoregression_returns_empty_result_without_training_examples(spark, tmp_path):
    row = {
        "row_id": 1,
        "item_id": "a",
        "start": "2024-01-01 00:00:00",
        "freq": "15min",
        "target": [1.0] * 12,
    }
    write_table(tmp_path, "packed_series", [row])
    result = forecasts.autoregressive_forecast(spark, str(tmp_path))
    assert result.isEmpty() and dict(result.dtypes)["slot"] == "timestamp_ntz"


def test_pooled_forecaster_beats_baseline(spark, large_sample_dir):
    assert_beats_baseline(
        forecasts.train_pooled_forecaster(spark, large_sample_dir), large_sample_dir
    )


def test_pooled_forecaster_beats_baseline_with_edge_case_series(spark, learnable_dir):
    assert_beats_baseline(
        forecasts.train_pooled_forecaster(spark, learnable_dir), learnable_dir
    )


def test_pooled_training_does_not_leak_test_series(spark, awkward_dir, tmp_path):
    rows = pd.read_parquet(table_path(awkward_dir, "packed_series"))
    is_test = rows.item_id.isin(load_held_out_series(awkward_dir).item_id)
    rows.loc[is_test, "target"] = rows.target[is_test] * -7
    altered_path = write_table(tmp_path, "packed_series", rows.to_dict("records"))
    weights = []
    for name, source in {
        "original": table_path(awkward_dir, "packed_series"),
        "altered": altered_path,
    }.items():
        train_forecaster(spark, source, str(tmp_path / name), passes=1)
        weights.append(load_forecaster(spark, str(tmp_path / name)).weights)
    assert np.array_equal(*weights)


def test_pooled_training_resumes_from_checkpoint(
    awkward_windows, tmp_path, monkeypatch
):
    uninterrupted_model = PooledForecaster.fit(
        awkward_windows, 12, str(tmp_path / "whole"), passes=3
    )
    original_weighted_sums = pooled._weighted_sums
    calls = []

    def interrupt_second_pass(*args):
        calls.append(True)
        if len(calls) == 2:
            raise InterruptedError
        return original_weighted_sums(*args)

    monkeypatch.setattr(pooled, "_weighted_sums", interrupt_second_pass)
    with pytest.raises(InterruptedError):
        PooledForecaster.fit(awkward_windows, 12, str(tmp_path), passes=3)
    resumed_model = PooledForecaster.fit(awkward_windows, 12, str(tmp_path), passes=3)
    assert len(calls) == 4 and np.array_equal(
        resumed_model.weights, uninterrupted_model.weights
    )

    subset_model = PooledForecaster.fit(
        awkward_windows.where("cut > 60"), 12, str(tmp_path), passes=1
    )
    assert len(calls) == 5 and not np.array_equal(
        subset_model.weights, resumed_model.weights
    )


def test_pooled_forecaster_matches_untrained_baseline_without_training_windows(
    spark, awkward_windows, tmp_path
):
    model = PooledForecaster.fit(awkward_windows.limit(0), 12, str(tmp_path))
    series_df = create_small_df(
        spark,
        [("a", [1.0, 5.0, 2.0]), ("b", [4.0])],
        "item_id string, target array<double>",
    )
    columns = ["item_id", "step", "q10", "q50", "q90"]
    expected = forecast_quantiles(series_df, ContextQuantileForecaster()).select(
        columns
    )
    assert_same_table(forecast_quantiles(series_df, model).select(columns), expected)


def test_comparison_scores_both_models_on_same_series(spark, awkward_dir):
    test_series = load_held_out_series(awkward_dir)
    mase_values = []
    for values in test_series.target:
        history = values[:-12]
        season_length = 96 if len(values) > 108 else 1
        if (
            naive_errors := np.abs(history[season_length:] - history[:-season_length])
        ).any():
            mase_values.append(
                np.abs(values[-12:] - np.median(history[-96:])).mean()
                / naive_errors.mean()
            )
    wql = (
        2
        * baseline_loss(test_series)
        / 3
        / sum(np.abs(values[-12:]).sum() for values in test_series.target)
    )
    in_domain_row, zero_shot_row = to_sorted_rows(
        forecasts.compare_zero_shot_in_domain(spark, awkward_dir)
    )
    assert zero_shot_row == (
        "zero_shot",
        len(test_series),
        pytest.approx(np.mean(mase_values)),
        pytest.approx(wql),
    )
    assert (
        in_domain_row[:2] == ("in_domain", len(test_series))
        and np.isfinite(in_domain_row[2:]).all()
    )


def test_load_forecaster_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_forecaster(spark, str(tmp_path))

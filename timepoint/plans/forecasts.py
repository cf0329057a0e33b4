"""Plans that generate forecasts and evaluate both built-in and external models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from timepoint.forecasting import scoring
from timepoint.forecasting.autoregression import Autoregression
from timepoint.forecasting.baselines import rolling_baselines
from timepoint.forecasting.forecaster import QUANTILE_LEVELS, Forecaster
from timepoint.jobs.end_to_end import records_to_forecasts
from timepoint.jobs.evaluation import backtest_forecasters, evaluate
from timepoint.jobs.forecast import (
    forecast_next_calls,
    forecast_series,
    summarize_paths,
)
from timepoint.jobs.series import build_series
from timepoint.jobs.training import compare_forecasters, train_forecaster
from timepoint.operators.windows import first_per_item
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import new_scratch_path, create_small_df


def _load_path_points(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    series_df = read_table(spark, data_dir, "packed_series")
    paths_df = read_table(spark, data_dir, "forecast_paths")
    return scoring.forecast_points_from_paths(series_df, paths_df, levels)


def forecast_series_zero_shot(
    spark: SparkSession, data_dir: str, model: Forecaster | str | None = None
) -> DataFrame:
    """Forecast three quantiles for the next 12 time steps of every parseable text series."""
    input_path = table_path(data_dir, "series_text")
    output_dir = new_scratch_path(spark, "forecasts")
    return forecast_series(spark, input_path, output_dir, "parquet", model)


def forecast_built_series(
    spark: SparkSession, data_dir: str, model: Forecaster | str | None = None
) -> DataFrame:
    """Build series from the stop calls, export them as CSV, and forecast the next 12 time steps of each."""
    output_dir = new_scratch_path(spark, "series")
    build_series(spark, table_path(data_dir, "labelled_stops"), output_dir)
    return forecast_series(spark, f"{output_dir}/all", output_dir, "csv", model)


def forecast_next_trips(
    spark: SparkSession, data_dir: str, model: Forecaster | str | None = None
) -> DataFrame:
    """Return the network's latest 96 stop calls as one standardised sequence, with a forecast of the next 12."""
    input_path = table_path(data_dir, "labelled_stops")
    output_dir = new_scratch_path(spark, "next-calls")
    return forecast_next_calls(spark, input_path, output_dir, model=model)


def raw_records_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation, series building and forecasting end to end to predict each item's next three hours."""
    return records_to_forecasts(
        spark,
        table_path(data_dir, "stop_records"),
        new_scratch_path(spark, "end-to-end"),
    )


def train_pooled_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled forecaster on the earlier series and forecast the holdout window of the later ones."""
    return train_forecaster(
        spark,
        table_path(data_dir, "packed_series"),
        new_scratch_path(spark, "forecaster"),
    )


def compare_zero_shot_in_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MASE and WQL of the zero-shot and trained forecasters."""
    return compare_forecasters(
        spark,
        table_path(data_dir, "packed_series"),
        new_scratch_path(spark, "comparison"),
    )


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one autoregressive model on all series and forecast each series 12 steps ahead."""
    series_df = first_per_item(read_table(spark, data_dir, "packed_series"))
    model = Autoregression.fit(series_df)
    if model is None:
        return create_small_df(
            spark, [], "item_id string, step int, slot timestamp_ntz, forecast double"
        )
    return model.roll_forward(series_df)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baselines at eight rolling origins covering the last day of each series."""
    return rolling_baselines(read_table(spark, data_dir, "packed_series"))


def zero_shot_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-shot MASE and WQL on each series' last three hours and on a rolling backtest of its last day."""
    path = table_path(data_dir, "packed_series")
    datasets = [
        {"name": "last_three_hours", "path": path},
        {"name": "last_day", "path": path, "rolls": 8},
    ]
    return backtest_forecasters(spark, datasets, new_scratch_path(spark, "backtests"))


def forecast_path_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each external model's sample paths into a mean and three quantiles per item and step."""
    return summarize_paths(
        spark,
        table_path(data_dir, "forecast_paths"),
        new_scratch_path(spark, "quantiles"),
    )


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return the MASE and WQL of each external model."""
    series_path = table_path(data_dir, "packed_series")
    forecasts_path = table_path(data_dir, "forecast_paths")
    return evaluate(
        spark,
        "packed_series",
        series_path,
        forecasts_path,
        new_scratch_path(spark, "metrics"),
    )


def forecast_mase_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's MASE per series, to show which series drive its overall score."""
    return scoring.mase_by_item(_load_path_points(spark, data_dir))


def forecast_loss_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's quantile loss and calibration at the nine deciles."""
    return scoring.loss_by_level(
        _load_path_points(spark, data_dir, scoring.DECILES), scoring.DECILES
    )


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's error and 80% prediction interval metrics per forecast step."""
    return scoring.error_by_step(_load_path_points(spark, data_dir))


def fine_tuning_gain(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "pretrained",
    challenger: str = "fine_tuned",
) -> DataFrame:
    """Compare the errors of the fine-tuned and pretrained external models at each step, paired by item."""
    return scoring.paired_gain(_load_path_points(spark, data_dir), baseline, challenger)

"""Forecasting jobs. ``model`` is a forecaster or the path of a saved one; the default is untrained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    Forecaster,
    forecast_next_rows,
    forecast_quantiles,
)
from timepoint.forecasting.paths import path_quantiles
from timepoint.forecasting.saved import load_forecaster
from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.operators.windows import (
    HORIZON,
    TRAINING_CONTEXT,
    ZERO_SHOT_CONTEXT,
    parse_valid_series,
)
from timepoint.sources.csv_files import materialize_csv
from timepoint.sources.feature_store import (
    FileFormat,
    read_stop_calls,
    select_with_row_id,
)
from timepoint.sources.series_files import read_series_text
from timepoint.sources.tables import read_with_schema


def forecast_series(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "csv",
    model: Forecaster | str | None = None,
    context: int = ZERO_SHOT_CONTEXT,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast quantiles for every valid text-encoded series, and write them to ``forecasts`` as CSV."""
    series_df = parse_valid_series(
        read_series_text(spark, source, file_format), last=context
    ).drop("start", "freq")
    forecasts_df = forecast_quantiles(
        series_df, load_forecaster(spark, model), context, horizon
    )
    return materialize_csv(forecasts_df.drop("mean"), f"{output}/forecasts")


def forecast_next_calls(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "parquet",
    model: Forecaster | str | None = None,
    context: int = TRAINING_CONTEXT,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast lateness for the network's next stop calls from the latest ones, and write ``next_calls`` as text."""
    calls_df = select_with_row_id(
        read_stop_calls(spark, source, file_format), ["timetable_time", LATENESS_COLUMN]
    )
    forecaster = load_forecaster(spark, model)
    steps_df = forecast_next_rows(
        calls_df,
        "timetable_time",
        LATENESS_COLUMN,
        "row_id",
        forecaster,
        context,
        horizon,
    )
    future_df = (
        steps_df.filter(F.col("step") > 0).coalesce(1).sortWithinPartitions("step")
    )
    lines_df = future_df.select(
        F.format_string("call %d: %.4f minutes", "step", "minutes")
    )
    lines_df.write.mode("overwrite").text(f"{output}/next_calls")
    return steps_df


def summarize_paths(spark: SparkSession, paths: str, output: str) -> DataFrame:
    """Write the per-step mean and three quantiles of external models' sample paths to ``path_quantiles`` as CSV."""
    return materialize_csv(
        path_quantiles(read_with_schema(spark, paths, "forecast_paths")),
        f"{output}/path_quantiles",
    )

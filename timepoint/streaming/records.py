"""Stateless streaming jobs that transform each row independently and append the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.times import WeekStart
from timepoint.operators.records import prepare_records, select_features
from timepoint.regression.diagnostics import residuals
from timepoint.regression.features import prepare_model_rows
from timepoint.regression.model import LinearModel
from timepoint.streaming.runner import (
    append_stream,
    read_stop_records_stream,
    read_parquet_stream,
)


def stream_features(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    periods: Mapping[str, str] | None = None,
    wrap_midnight: bool = False,
    week_start: WeekStart = "sun",
) -> DataFrame:
    """Prepare incoming stop records and append them to the feature table exactly once."""
    prepared_df = prepare_records(
        read_stop_records_stream(spark, source, periods), wrap_midnight, week_start
    )
    return append_stream(select_features(prepared_df), output, every)


def stream_scores(
    spark: SparkSession, source: str, model: str, output: str, every: str | None = None
) -> DataFrame:
    """Predict the lateness of incoming stop calls, labelled or unlabelled, with a saved linear model."""
    linear_model = LinearModel.load(spark, model)
    features_df = prepare_model_rows(
        read_parquet_stream(spark, source, "labelled_stops"),
        linear_model.spec,
        labelled=False,
    )
    return append_stream(
        residuals(linear_model, features_df, ["row_id", "dataset"]), output, every
    )

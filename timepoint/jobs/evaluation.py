"""Evaluation jobs that score forecasts against the holdout period of every series using MASE and WQL.

WQL is averaged over the quantile ``levels``, which are recorded in ``metrics``. Scores are comparable only at the same levels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    ContextQuantileForecaster,
    Forecaster,
)
from timepoint.forecasting.saved import load_forecaster
from timepoint.forecasting.scoring import (
    DECILES,
    compare_models,
    score_models,
    forecast_points_from_paths,
)
from timepoint.operators.columns import union_all
from timepoint.operators.windows import (
    HORIZON,
    TRAINING_CONTEXT,
    backtest_windows,
    first_per_item,
)
from timepoint.sources.csv_files import write_csv
from timepoint.sources.series_files import read_series_parquet
from timepoint.sources.tables import read_with_schema
from timepoint.workspace import materialize


@dataclass(frozen=True)
class BacktestSpec:
    """The name and path of a packed series dataset, with its :func:`backtest_windows` parameters."""

    name: str
    path: str
    horizon: int = HORIZON
    offset: int | None = None
    rolls: int = 1


def _write_metrics(scores: DataFrame, levels: Sequence[float], output: str) -> None:
    metrics = scores.select(
        "dataset", "model", F.col("mase").alias("MASE"), F.col("wql").alias("WQL")
    )
    write_csv(
        metrics.withColumn("levels", F.lit(" ".join(map(str, sorted(levels))))),
        f"{output}/metrics",
    )


def evaluate(
    spark: SparkSession,
    name: str,
    series: str,
    paths: str,
    output: str,
    horizon: int = HORIZON,
    levels: Sequence[float] = DECILES,
) -> DataFrame:
    """Score each model's sample paths on the dataset ``name``, and write ``metrics`` as CSV."""
    points = forecast_points_from_paths(
        read_series_parquet(spark, series),
        read_with_schema(spark, paths, "forecast_paths"),
        levels,
        horizon,
    )
    scores = materialize(score_models(points, levels))
    _write_metrics(scores.withColumn("dataset", F.lit(name)), levels, output)
    return scores


def backtest_forecasters(
    spark: SparkSession,
    datasets: Sequence[Mapping[str, Any]],
    output: str,
    models: Mapping[str, Forecaster | str] | None = None,
    context: int = TRAINING_CONTEXT,
    levels: Sequence[float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Run rolling-origin backtests of forecasters on several datasets, and write ``metrics`` as CSV.

    Each entry in ``datasets`` holds the fields of a :class:`BacktestSpec`. ``models`` maps names to
    forecasters or saved model paths, which are scored alongside the untrained ``zero_shot`` baseline.
    """
    specs = [BacktestSpec(**fields) for fields in datasets]
    models = {"zero_shot": ContextQuantileForecaster(levels), **(models or {})}
    forecasters = {
        name: load_forecaster(spark, model) for name, model in models.items()
    }

    def score_dataset(spec: BacktestSpec) -> DataFrame:
        series = first_per_item(read_series_parquet(spark, spec.path))
        windows = backtest_windows(series, spec.horizon, spec.offset, spec.rolls)
        scores = compare_models(windows, forecasters, context, spec.horizon, levels)
        return scores.select(F.lit(spec.name).alias("dataset"), "*")

    all_scores = materialize(union_all(map(score_dataset, specs)))
    _write_metrics(all_scores, levels, output)
    return all_scores

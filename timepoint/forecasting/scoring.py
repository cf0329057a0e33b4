"""Forecast accuracy metrics.

MASE is the mean absolute scaled error of Hyndman and Koehler (2006), computed on the median forecast.
WQL is twice the total pinball loss divided by the sum of absolute actuals, averaged over the levels.
Metrics are computed from *forecast points*: rows of ``model``, ``item_id``, ``roll``, ``step``, ``actual``,
the quantile columns, and the ``season`` and ``naive_error`` of the history before that roll.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    Forecaster,
    forecast_quantiles,
    quantile_levels_by_column,
)
from timepoint.forecasting.paths import path_quantiles
from timepoint.functions.arrays import mean_absolute_change, tail
from timepoint.operators.columns import union_all
from timepoint.operators.windows import HORIZON, first_per_item, season_length
from timepoint.workspace import create_small_df

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Floating-point tolerance within which an actual is treated as equal to a quantile.
_TOLERANCE = 1e-9


def with_naive_error(windows: DataFrame) -> DataFrame:
    """Add the seasonal naive MAE of ``history``, with a one-day lag, or one slot if it spans a day or less."""
    season = season_length(windows)
    seasonal_df = windows.withColumn(
        "season", F.when(F.size("history") > season, season).otherwise(1)
    )
    return seasonal_df.withColumn(
        "naive_error", mean_absolute_change("history", F.col("season"))
    )


def _extract_holdout(series: DataFrame, horizon: int) -> DataFrame:
    """Return each item's last ``horizon`` values as ``actual``, with the naive error of the history before them.

    Items with no history are dropped. Series are reduced before deduplication to keep the shuffle small.
    """
    history_length = F.greatest(F.size("target") - horizon, F.lit(0))
    split_df = series.withColumns(
        {
            "length": history_length,
            "history": F.slice("target", 1, history_length),
            "actual": tail("target", horizon),
        }
    )
    holdout_df = with_naive_error(split_df).select(
        "item_id", "row_id", "start", "length", "actual", "season", "naive_error"
    )
    return (
        first_per_item(holdout_df)
        .filter(F.col("length") > 0)
        .drop("row_id", "start", "length")
    )


def _with_actual_at_step(forecasts: DataFrame) -> DataFrame:
    """Replace the ``actual`` array with its element at each row's ``step``, dropping out-of-range steps."""
    in_range_df = forecasts.filter(F.col("step") <= F.size("actual"))
    return in_range_df.withColumn("actual", F.col("actual")[F.col("step") - 1])


def forecast_points_from_paths(
    series: DataFrame,
    paths: DataFrame,
    levels: Sequence[float] = QUANTILE_LEVELS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build forecast points from external models' sample paths, which predict each item's holdout values."""
    forecasts = path_quantiles(paths, levels).join(
        _extract_holdout(series, horizon), "item_id"
    )
    return _with_actual_at_step(forecasts).withColumn("roll", F.lit(0))


def backtest(
    windows: DataFrame, model: Forecaster, context: int, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each backtest window from its history and return forecast points without a ``model`` column."""
    history_df = with_naive_error(windows).withColumnRenamed("history", "target")
    return _with_actual_at_step(forecast_quantiles(history_df, model, context, horizon))


def _pinball_loss(quantile_column: str, level: Column | float) -> Column:
    error = F.col("actual") - F.col(quantile_column)
    return F.greatest(level * error, (level - 1) * error)


def _median_forecast_error() -> Column:
    return F.col("actual") - F.col("q50")


def _aggregate_by_item(points: DataFrame, *aggregates: Column) -> DataFrame:
    item_metrics = points.groupBy("model", "item_id", "roll").agg(
        F.max("season").alias("season"),
        F.avg(F.abs(_median_forecast_error())).alias("mae"),
        F.max("naive_error").alias("naive_error"),
        *aggregates,
    )
    return item_metrics.withColumn("mase", F.try_divide("mae", "naive_error"))


def mase_by_item(points: DataFrame) -> DataFrame:
    """Compute MASE per model and item at the first origin; null if the history is constant or a single value."""
    return _aggregate_by_item(points.filter(F.col("roll") == 0)).drop("roll")


def score_models(points: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Compute MASE and WQL per model over all rolls. ``n_unscaled`` forecasts have null MASE and only affect WQL."""
    if 0.5 not in levels:
        raise ValueError("MASE is taken of the median, so the levels must include 0.5")
    losses = [
        _pinball_loss(name, level)
        for name, level in quantile_levels_by_column(levels).items()
    ]
    item_metrics = _aggregate_by_item(
        points,
        F.sum(sum(losses) / len(losses)).alias("loss"),
        F.sum(F.abs("actual")).alias("size"),
    )
    return item_metrics.groupBy("model").agg(
        F.count_if(F.col("roll") == 0).alias("n_items"),
        F.count_if(F.isnull("mase")).alias("n_unscaled"),
        F.avg("mase").alias("mase"),
        F.try_divide(2 * F.sum("loss"), F.sum("size")).alias("wql"),
    )


def compare_models(
    windows: DataFrame,
    models: Mapping[str, Forecaster],
    context: int,
    horizon: int = HORIZON,
    levels: Sequence[float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Compute MASE and WQL for each forecaster on the same backtest windows; null if there are no windows."""

    def backtest_model(name: str) -> DataFrame:
        points = backtest(windows, models[name], context, horizon).withColumn(
            "model", F.lit(name)
        )
        if missing := [
            level
            for column, level in quantile_levels_by_column(levels).items()
            if column not in points.columns
        ]:
            raise ValueError(f"The forecaster {name} gives no quantiles at {missing}")
        return points.select(
            "model",
            "item_id",
            "roll",
            "actual",
            "season",
            "naive_error",
            *quantile_levels_by_column(levels),
        )

    placeholder_df = create_small_df(
        windows.sparkSession,
        [(name, 0) for name in models],
        "model string, n_items bigint",
    )
    scores = score_models(union_all(map(backtest_model, models)), levels).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return scores.groupBy("model").agg(
        *(F.max(name).alias(name) for name in ("n_items", "mase", "wql"))
    )


def paired_gain(points: DataFrame, baseline: str, challenger: str) -> DataFrame:
    """Compute the challenger's per-step MAE reduction over the baseline, on items that both models forecast.

    ``t_statistic`` is the mean gain divided by its standard error; a magnitude above about 2 is significant.
    """

    def absolute_error(model: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.abs(_median_forecast_error())))

    gains_df = points.groupBy("item_id", "roll", "step").agg(
        (absolute_error(baseline) - absolute_error(challenger)).alias("gain")
    )
    return (
        gains_df.filter(F.isnotnull("gain"))
        .groupBy("step")
        .agg(
            F.count("*").alias("n_items"),
            F.avg("gain").alias("avg_gain"),
            (F.count_if(F.col("gain") > _TOLERANCE) / F.count("*")).alias("win_share"),
            F.try_divide(
                F.avg("gain") * F.sqrt(F.count("*")), F.stddev_samp("gain")
            ).alias("t_statistic"),
        )
    )


def loss_by_level(points: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Compute pinball loss per model and level. For a calibrated model, ``below_share`` is close to the level."""
    level_metrics = []
    for name, level in quantile_levels_by_column(levels).items():
        loss = F.sum(_pinball_loss(name, level))
        level_metrics.append(
            F.struct(
                F.lit(round(100 * level)).alias("level_pct"),
                F.count("*").alias("points"),
                loss.alias("loss"),
                F.try_divide(2 * loss, F.sum(F.abs("actual"))).alias("wql"),
                (
                    F.count_if(F.col("actual") <= F.col(name) + _TOLERANCE)
                    / F.count("*")
                ).alias("below_share"),
            )
        )
    return points.groupBy("model").agg(F.inline(F.array(*level_metrics)))


def error_by_step(points: DataFrame) -> DataFrame:
    """Compute the median's bias and MAE, and the 80% prediction interval's width and coverage, per model and step."""
    is_covered = F.col("actual").between(
        F.col("q10") - _TOLERANCE, F.col("q90") + _TOLERANCE
    )
    return points.groupBy("model", "step").agg(
        F.count("*").alias("n_items"),
        F.avg(_median_forecast_error()).alias("bias"),
        F.avg(F.abs(_median_forecast_error())).alias("mae"),
        F.avg(F.col("q90") - F.col("q10")).alias("band_width"),
        (F.count_if(is_covered) / F.count("*")).alias("coverage"),
    )

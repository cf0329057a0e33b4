"""Naive point-forecast baselines that any trained model should outperform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.arrays import last_value, sorted_quantile, tail
from timepoint.functions.times import SLOTS_PER_DAY
from timepoint.operators.windows import (
    HORIZON,
    ZERO_SHOT_CONTEXT,
    backtest_windows,
    first_per_item,
)


def rolling_baselines(
    series: DataFrame,
    rolls: int = SLOTS_PER_DAY // HORIZON,
    horizon: int = HORIZON,
    context: int = ZERO_SHOT_CONTEXT,
    season: int = SLOTS_PER_DAY,
) -> DataFrame:
    """Compute MAE and RMSE of three baselines in a rolling-origin backtest over the end of each item's series.

    ``last_value`` repeats the latest value and ``context_median`` repeats the context's median. ``seasonal``
    uses the value from one season earlier, falling back to the latest value if the history is too short.
    """
    truncated_series = series.withColumn(
        "target", tail("target", rolls * horizon + max(season, context))
    )
    windows_df = backtest_windows(
        first_per_item(truncated_series), horizon, rolls=rolls
    )
    origins_df = windows_df.withColumn(
        "ascending", F.sort_array(tail("history", context))
    ).select(
        "roll",
        "actual",
        "history",
        last_value("history").alias("last_value"),
        sorted_quantile("ascending", 0.5).alias("context_median"),
    )
    steps_df = origins_df.select("*", F.posexplode("actual").alias("index", "value"))
    seasonal_lag = F.get("history", F.size("history") + F.col("index") - season)
    forecasts_df = steps_df.withColumn(
        "seasonal", F.coalesce(seasonal_lag, "last_value")
    ).unpivot(
        ["roll", "index", "value"],
        ["last_value", "context_median", "seasonal"],
        "method",
        "forecast",
    )
    error = F.col("value") - F.col("forecast")
    return forecasts_df.groupBy("method", "roll").agg(
        F.count_if(F.col("index") == 0).alias("n_items"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )

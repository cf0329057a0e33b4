"""Aggregate sample paths from external models into quantiles per item and step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    quantile_levels_by_column,
    summarize_values,
)
from timepoint.functions import weighted
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import broadcast_if_small, frequency_table
from timepoint.operators.quantiles import grouped_quantiles
from timepoint.workspace import materialize

MAX_PATHS_PER_TASK = 2_000
_FORECAST_KEY = ["model", "item_id"]


def _summarize_paths_in_task(paths: DataFrame, levels: Sequence[float]) -> DataFrame:
    distinct_paths = F.collect_set(F.struct("path_no", "path_values"))["path_values"]
    grouped_df = paths.groupBy(_FORECAST_KEY).agg(distinct_paths.alias("all"))
    values_by_step = F.transform(
        F.col("all")[0], lambda _, step: F.transform("all", lambda path: path[step])
    )
    steps_df = grouped_df.select(
        *_FORECAST_KEY, F.posexplode(values_by_step).alias("index", "values")
    )
    counted_df = steps_df.select(
        *_FORECAST_KEY,
        (F.col("index") + 1).alias("step"),
        F.size("values").alias("paths"),
        "values",
    )
    return summarize_values(counted_df, "values", levels)


def _summarize_paths_distributed(
    paths: DataFrame, levels: Sequence[float]
) -> DataFrame:
    values_df = paths.distinct().select(
        *_FORECAST_KEY, F.posexplode("path_values").alias("index", "value")
    )
    counts_df = frequency_table(
        values_df, *_FORECAST_KEY, (F.col("index") + 1).alias("step"), "value"
    )
    aggregations = weighted.count().cast("int").alias("paths"), weighted.mean(
        "value"
    ).alias("mean")
    return grouped_quantiles(
        counts_df,
        [*_FORECAST_KEY, "step"],
        "value",
        quantile_levels_by_column(levels),
        *aggregations,
    )


def path_quantiles(
    paths: DataFrame,
    levels: Sequence[float] = QUANTILE_LEVELS,
    max_paths_per_task: int = MAX_PATHS_PER_TASK,
) -> DataFrame:
    """Deduplicate paths, then compute their count (``paths``), ``mean`` and exact quantiles per model, item and step.

    A forecast's paths are normally sorted in a single task. Skewed keys with more than
    ``max_paths_per_task`` input rows use a distributed sort, which gives the same result.
    """
    skewed_keys = frequency_table(paths, *_FORECAST_KEY).filter(
        F.col(RECORD_COUNT_COLUMN) > max_paths_per_task
    )
    if skewed_keys.isEmpty():
        return _summarize_paths_in_task(paths, levels)
    skewed_keys = broadcast_if_small(materialize(skewed_keys))
    non_skewed_df = _summarize_paths_in_task(
        paths.join(skewed_keys, _FORECAST_KEY, "left_anti"), levels
    )
    return non_skewed_df.unionByName(
        _summarize_paths_distributed(
            paths.join(skewed_keys, _FORECAST_KEY, "left_semi"), levels
        )
    )

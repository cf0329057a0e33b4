"""Jobs that train forecasters and backtest them on the final steps of held-out series.

``series`` is a Parquet directory of packed series, or a mapping from directory to weight. A weight sets that
dataset's share of the training loss, regardless of its size. Each dataset is split by start time, unless
``test_series`` points to a separate test set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    ContextQuantileForecaster,
    Forecaster,
    quantile_levels_by_column,
)
from timepoint.forecasting.pooled import TRAINING_PASSES, PooledForecaster
from timepoint.forecasting.saved import load_forecaster
from timepoint.forecasting.scoring import backtest, compare_models
from timepoint.operators import windows
from timepoint.operators.columns import union_all
from timepoint.operators.windows import HORIZON, MIN_PAST, TRAINING_CONTEXT
from timepoint.sources.csv_files import materialize_csv
from timepoint.sources.series_files import read_series_parquet, materialize_series
from timepoint.workspace import run_concurrently


def _load_train_and_test(
    spark: SparkSession,
    series: str | Mapping[str, float],
    test_series: str | None,
    *window_args: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the training windows and test series. ``window_args`` is ``(context, horizon, min_past)``."""
    weights = {series: 1.0} if isinstance(series, str) else series
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "series must name at least one folder, each with a positive weight"
        )
    datasets = [
        windows.first_per_item(read_series_parquet(spark, path)) for path in weights
    ]
    if test_series is None:
        split_dfs = [windows.split_by_start(materialize_series(df)) for df in datasets]
        is_train = F.col("split") == "train"
        datasets, test_df = [df.filter(is_train) for df in split_dfs], union_all(
            split_dfs
        ).filter(~is_train)
    else:
        test_df = windows.first_per_item(read_series_parquet(spark, test_series))
    return (
        _mix_datasets(
            [windows.training_windows(df, *window_args) for df in datasets],
            list(weights.values()),
        ),
        test_df,
    )


def _mix_datasets(datasets: Sequence[DataFrame], weights: Sequence[float]) -> DataFrame:
    """Union the datasets, weighting rows so that each dataset has its given share and the mean ``weight`` is 1."""
    if len(datasets) == 1:
        return datasets[0]
    row_counts = run_concurrently(
        datasets[0].sparkSession, *(df.count for df in datasets)
    )
    row_weights = [
        weight / sum(weights) * sum(row_counts) / max(n_rows, 1)
        for weight, n_rows in zip(weights, row_counts)
    ]
    return union_all(
        df.withColumn("weight", F.lit(weight))
        for df, weight in zip(datasets, row_weights)
    )


def train_forecaster(
    spark: SparkSession,
    series: str | Mapping[str, float],
    output: str,
    test_series: str | None = None,
    context: int = TRAINING_CONTEXT,
    horizon: int = HORIZON,
    min_past: int = MIN_PAST,
    passes: int = TRAINING_PASSES,
    levels: Sequence[float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Train and save the pooled forecaster, resuming any interrupted run, and backtest it on the test series."""
    train_df, test_df = _load_train_and_test(
        spark, series, test_series, context, horizon, min_past
    )
    PooledForecaster.fit(train_df, horizon, output, levels, passes).save(spark, output)
    predictions_df = backtest(
        windows.backtest_windows(test_df, horizon),
        PooledForecaster.load(spark, output),
        context,
        horizon,
    )
    return predictions_df.select(
        "item_id", "step", "actual", *quantile_levels_by_column(levels)
    )


def compare_forecasters(
    spark: SparkSession,
    series: str | Mapping[str, float],
    output: str,
    test_series: str | None = None,
    context: int = TRAINING_CONTEXT,
    horizon: int = HORIZON,
    min_past: int = MIN_PAST,
    others: Mapping[str, Forecaster | str] | None = None,
    levels: Sequence[float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Evaluate the zero-shot and a newly trained forecaster on the same test series, and write ``scores`` as CSV.

    ``others`` maps names to additional forecasters, or paths of saved ones, to include in the comparison.
    """
    train_df, test_df = _load_train_and_test(
        spark, series, test_series, context, horizon, min_past
    )
    models = {
        "zero_shot": ContextQuantileForecaster(levels),
        "in_domain": PooledForecaster.fit(train_df, horizon, f"{output}/model", levels),
        **{
            name: load_forecaster(spark, model)
            for name, model in (others or {}).items()
        },
    }
    scores_df = compare_models(
        windows.backtest_windows(test_df, horizon), models, context, horizon, levels
    )
    return materialize_csv(scores_df, f"{output}/scores")

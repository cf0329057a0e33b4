"""The forecaster protocol, its untrained default, and a batch inference adapter for Python models."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.arrays import array_mean, sorted_quantile
from timepoint.operators.batches import padded_matrix
from timepoint.operators.columns import drop_incomplete
from timepoint.operators.ranking import top_k
from timepoint.operators.scaling import fit_scale
from timepoint.operators.windows import (
    HORIZON,
    TRAINING_CONTEXT,
    ZERO_SHOT_CONTEXT,
    context_tail,
)
from timepoint.workspace import materialize, run_concurrently

QUANTILE_LEVELS = (0.1, 0.5, 0.9)

PredictFn = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
"""Takes contexts (series × time, left-padded with NaN) and a horizon. Returns quantiles
(series × step × level) and means (series × step)."""


class Forecaster(Protocol):
    """Interface for models that produce quantile forecasts from a context window."""

    def forecast(self, contexts: DataFrame, horizon: int) -> DataFrame:
        """Replace each row's non-empty ``context`` with one row per ``step``: ``mean``, ``q10``, ..."""


def quantile_levels_by_column(levels: Sequence[float]) -> dict[str, float]:
    """Map column names to quantile levels, e.g. ``q10`` to 0.1."""
    return {f"q{round(100 * level)}": level for level in levels}


def explode_steps(df: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into one row per ``step``, from 1 to ``horizon``."""
    return df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def summarize_values(
    df: DataFrame, column: str, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    """Replace an array column with its ``mean`` and its interpolated quantiles."""
    quantiles = {
        name: sorted_quantile(column, level)
        for name, level in quantile_levels_by_column(levels).items()
    }
    sorted_values_df = df.withColumn(column, F.sort_array(column))
    return sorted_values_df.withColumns({"mean": array_mean(column), **quantiles}).drop(
        column
    )


@dataclass(frozen=True)
class ContextQuantileForecaster:
    """Untrained forecaster that predicts the context's empirical distribution at every step."""

    levels: Sequence[float] = QUANTILE_LEVELS

    def forecast(self, contexts: DataFrame, horizon: int) -> DataFrame:
        """Return the context's mean and quantiles for every step."""
        steps_df = explode_steps(
            summarize_values(contexts, "context", self.levels), horizon
        )
        return steps_df.select(
            *contexts.drop("context").columns,
            "step",
            "mean",
            *quantile_levels_by_column(self.levels),
        )


@dataclass(frozen=True)
class BatchForecaster:
    """Runs a Python model on the executors. ``load`` is called once per task."""

    load: Callable[[], PredictFn]
    levels: Sequence[float] = QUANTILE_LEVELS
    batch_size: int = 1024

    def forecast(self, contexts: DataFrame, horizon: int) -> DataFrame:
        """Run the model in an Arrow UDF on only the ``context`` column and explode the predictions in the JVM."""
        load_model = self.load
        batch_size = self.batch_size
        output_columns = ["mean", *quantile_levels_by_column(self.levels)]
        values_per_row = horizon * len(output_columns)

        @F.arrow_udf("array<double>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = load_model()
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    context_batch = batch.slice(start, batch_size)
                    quantiles, means = predict(padded_matrix(context_batch), horizon)
                    values = np.dstack([means, quantiles]).astype(float)
                    if values.shape != (
                        len(context_batch),
                        horizon,
                        len(output_columns),
                    ):
                        raise ValueError(
                            f"The model returned quantiles of shape {quantiles.shape}."
                        )
                    yield pa.ListArray.from_arrays(
                        np.arange(len(context_batch) + 1) * values_per_row,
                        values.ravel(),
                    )

        steps_df = explode_steps(
            contexts.withColumn("_values", run_model("context")).drop("context"),
            horizon,
        )
        offset = (F.col("step") - 1) * len(output_columns)
        return steps_df.withColumns(
            {
                name: F.col("_values")[offset + i]
                for i, name in enumerate(output_columns)
            }
        ).drop("_values")


def forecast_quantiles(
    series: DataFrame,
    model: Forecaster | None = None,
    context: int = ZERO_SHOT_CONTEXT,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast every series from the end of its ``target``, preserving the other columns."""
    return (model or ContextQuantileForecaster()).forecast(
        context_tail(series, context), horizon
    )


def forecast_next_rows(
    df: DataFrame,
    time_col: str,
    value_col: str,
    key_col: str,
    model: Forecaster | None = None,
    context: int = TRAINING_CONTEXT,
    horizon: int = HORIZON,
) -> DataFrame:
    """Treat the whole table as one standardised series and forecast the mean of its next rows.

    Returns the context rows (``step`` <= 0) and the forecasts, with each value both standardised (``z``)
    and in ``minutes``. Only the latest rows are collected into a single partition.
    """
    complete_df = drop_incomplete(df, [time_col, value_col]).select(
        time_col, key_col, value_col
    )
    scaler, latest_df = run_concurrently(
        df.sparkSession,
        lambda: fit_scale(complete_df, value_col),
        lambda: materialize(
            top_k(complete_df, [F.desc(time_col), F.desc(key_col)], context)
        ),
    )
    context_df = latest_df.select(
        (1 - F.col("position")).alias("step"),
        key_col,
        scaler.standardize(value_col).alias("z"),
        F.col(value_col).alias("minutes"),
    )
    series = context_df.agg(
        F.sort_array(F.collect_list(F.struct("step", "z")))["z"].alias("target")
    )
    forecasts_df = forecast_quantiles(
        series.filter(F.size("target") > 0), model, context, horizon
    )
    future_df = forecasts_df.select(
        "step", F.col("mean").alias("z"), scaler.unstandardize("mean").alias("minutes")
    )
    return context_df.unionByName(future_df, allowMissingColumns=True)

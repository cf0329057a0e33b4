"""A global quantile forecaster trained on all series together.

Fits one linear quantile regression per forecast step and quantile level, predicting the change from
the latest value from summary features of the context. Training uses the MM algorithm of Hunter and
Lange (2000): each pass solves a weighted least-squares problem that majorizes the pinball loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import (
    QUANTILE_LEVELS,
    quantile_levels_by_column,
    explode_steps,
)
from timepoint.forecasting.progress import TrainingRun
from timepoint.functions import arrays
from timepoint.functions.common import nested_literal
from timepoint.operators.batches import padded_matrix, sum_over_batches
from timepoint.operators.windows import season_length
from timepoint.sources.folders import Folder
from timepoint.workspace import release_materialized, materialize

MODEL_FILE = "pooled.json"
TRAINING_PASSES = 6

_RECENT_SLOTS = 12
# Number of features after the quantile features.
_NUM_SUMMARY_FEATURES = 12
# L2 regularization towards the untrained weights, in equivalent windows; dominates when data is scarce.
_PRIOR_WINDOWS = 20
# Additional regularization per window keeps the equations solvable when features are collinear.
_PRIOR_PER_WINDOW = 1e-6
# Initial and minimum smoothing of the pinball loss, in minutes. The value is halved on each pass.
_SMOOTHING = (0.5, 0.03)


def _with_features(contexts: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Replace ``context`` with its ``latest`` value and a ``features`` array that starts with its quantiles.

    Gap filling can leave a series constant for hours. The features therefore measure variability, both
    recently and at the same time on the previous day, and use it to scale the mean-reversion term.
    """
    size = F.size("context")
    season = season_length(contexts)
    recent = arrays.tail("context", _RECENT_SLOTS)
    previous_day = F.slice("context", size - season + 1, _RECENT_SLOTS)
    array_columns = {
        "_sorted": F.sort_array("context"),
        "_recent": recent,
        "_day_before": F.when(size >= season, previous_day).otherwise(recent),
    }
    latest = F.col("latest")

    def distinct_ratio(values: str) -> Column:
        return (F.size(F.array_distinct(values)) - 1) / _RECENT_SLOTS

    summary_columns = {
        "_pull": arrays.array_mean("context") - latest,
        "_lively": distinct_ratio("_recent"),
        "_was_lively": distinct_ratio("_day_before"),
    }
    features = F.array(
        *(arrays.sorted_quantile("_sorted", level) - latest for level in levels),
        F.lit(1.0),
        "_pull",
        arrays.array_mean(arrays.tail("_recent", 4)) - latest,
        arrays.array_mean("_recent") - latest,
        arrays.array_mean("_day_before") - latest,
        F.coalesce(arrays.mean_absolute_change("_recent"), F.lit(0.0)),
        *(
            F.col(name) * factor
            for name in ("_lively", "_was_lively")
            for factor in (1, F.col("_pull"), latest)
        ),
    )
    summary_df = contexts.withColumns(
        {"latest": arrays.last_value("context"), **array_columns}
    ).withColumns(summary_columns)
    return summary_df.withColumn("features", features).drop(
        "context", *array_columns, *summary_columns
    )


def _weighted_sums(
    examples: DataFrame, weights: np.ndarray, levels: Sequence[float], smoothing: float
) -> np.ndarray:
    """Compute one pass's normal equations per step and level, with the right-hand side as the last column."""
    asymmetry = 2 * np.array(levels) - 1

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        x = padded_matrix(batch["features"])
        y = padded_matrix(batch["changes"]).T[:, None]
        sample_weights = batch["weight"].to_numpy()
        irls_weights = sample_weights / (smoothing + np.abs(y - weights @ x.T))
        lhs = np.tensordot(irls_weights, x[:, :, None] * x[:, None, :], axes=1)
        rhs = (irls_weights * y + asymmetry[:, None] * sample_weights) @ x
        return np.concatenate([lhs, rhs[..., None]], axis=-1)

    return sum_over_batches(
        examples, compute_batch_sums, (*weights.shape, weights.shape[-1] + 1)
    )


@dataclass(frozen=True)
class PooledForecaster:
    """A trained :class:`~timepoint.forecasting.forecaster.Forecaster`; ``weights`` has shape (step, level, feature)."""

    levels: tuple[float, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        windows: DataFrame,
        horizon: int,
        output: str,
        levels: Sequence[float] = QUANTILE_LEVELS,
        passes: int = TRAINING_PASSES,
    ) -> "PooledForecaster":
        """Train on windows of ``past`` and ``future`` values, checkpointing to ``output`` after every pass.

        Training starts from the untrained forecaster, which is returned if there are no windows.
        An optional ``weight`` column provides sample weights.
        """
        levels, sample_weight = sorted(levels), (
            F.col("weight") if "weight" in windows.columns else F.lit(1.0)
        )
        features_df = _with_features(
            windows.withColumnRenamed("past", "context"), levels
        )
        changes = F.transform("future", lambda value: value - F.col("latest"))
        examples = materialize(
            features_df.select(
                "features", changes.alias("changes"), sample_weight.alias("weight")
            )
        )
        initial_weights = np.tile(
            np.eye(len(levels), len(levels) + _NUM_SUMMARY_FEATURES), (horizon, 1, 1)
        )
        run = TrainingRun(examples, output, list(levels), initial_weights)
        regularization = _PRIOR_WINDOWS + _PRIOR_PER_WINDOW * run.examples

        def update_weights(weights: np.ndarray, completed_passes: int) -> np.ndarray:
            sums = _weighted_sums(
                examples,
                weights,
                levels,
                max(_SMOOTHING[0] / 2**completed_passes, _SMOOTHING[1]),
            )
            lhs = sums[..., :-1] + regularization * np.eye(weights.shape[-1])
            rhs = sums[..., -1:] + regularization * initial_weights[..., None]
            # Round away floating-point noise from the task summation order so that reruns are reproducible.
            return np.linalg.solve(lhs, rhs)[..., 0].round(6)

        trained_weights = run.complete(passes, update_weights)
        release_materialized(examples)
        return cls(tuple(levels), trained_weights)

    def forecast(self, contexts: DataFrame, horizon: int) -> DataFrame:
        """Forecast inside the JVM. Quantiles are sorted to prevent crossing; ``mean`` is their average."""
        if horizon > len(self.weights):
            raise ValueError(
                f"The model was trained for {len(self.weights)} steps, not {horizon}."
            )
        step_weights = nested_literal(
            self.weights.tolist(), "array<array<array<double>>>"
        )[F.col("step") - 1]
        predictions = F.transform(
            step_weights,
            lambda weights: F.col("latest") + arrays.dot(weights, "features"),
        )
        steps_df = explode_steps(
            _with_features(contexts, self.levels), horizon
        ).withColumn("_values", F.sort_array(predictions))
        quantiles = {
            name: F.col("_values")[i]
            for i, name in enumerate(quantile_levels_by_column(self.levels))
        }
        forecasts = steps_df.withColumns(
            {"mean": arrays.array_mean("_values"), **quantiles}
        )
        return forecasts.drop("latest", "features", "_values")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder."""
        Folder(spark, path).write_json(
            MODEL_FILE, {"levels": self.levels, "weights": self.weights.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledForecaster":
        """Read a model written by :meth:`save`."""
        model_data = Folder(spark, path).read_json(MODEL_FILE)
        return cls(tuple(model_data["levels"]), np.array(model_data["weights"]))

"""Global linear autoregressive model, with one set of coefficients shared by all series."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import explode_steps
from timepoint.functions.arrays import dot, tail
from timepoint.functions.common import nested_literal
from timepoint.operators import moments
from timepoint.operators.batches import sum_over_batches
from timepoint.operators.windows import HORIZON, slot_at

_WINDOW_BATCH_SIZE = 1 << 14


def _window_gram_matrix(
    batch: pa.RecordBatch, length: int, origin: float
) -> np.ndarray:
    """Compute the Gram matrix of all sliding windows of ``length`` values within a series, shifted by ``origin``."""
    series_indices = pc.list_parent_indices(batch["target"]).to_numpy()
    windows = sliding_window_view(
        pc.list_flatten(batch["target"]).to_numpy() - origin, length
    )
    valid_starts = np.flatnonzero(
        series_indices[: len(windows)] == series_indices[length - 1 :]
    )
    chunks = np.split(
        valid_starts, range(_WINDOW_BATCH_SIZE, len(valid_starts), _WINDOW_BATCH_SIZE)
    )
    return sum(moments.cross_product_matrix(windows[chunk]) for chunk in chunks)


@dataclass(frozen=True)
class Autoregression:
    """Predicts a value from its lagged values. ``weights`` are ordered from the oldest lag to the most recent."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, series: DataFrame, lags: int = 12, alpha: float = 0.001
    ) -> "Autoregression | None":
        """Fit closed-form ridge regression on all values with ``lags`` predecessors; return None if there are none."""
        training_series = series.filter(F.size("target") > lags).select("target")
        (origin,) = moments.pick_origin(
            training_series.select(F.col("target")[0].alias("value")), ["value"]
        )
        compute_gram = partial(_window_gram_matrix, length=lags + 1, origin=origin)
        gram = sum_over_batches(training_series, compute_gram, (lags + 2, lags + 2))
        if gram[0, 0] == 0:
            return None
        means = origin + gram[0, 1:] / gram[0, 0]
        covariance = moments.covariance_matrix(gram)
        weights = np.linalg.lstsq(
            covariance[:-1, :-1] + alpha * np.eye(lags), covariance[:-1, -1]
        )[0]
        return cls(tuple(weights.tolist()), float(means[-1] - weights @ means[:-1]))

    def _unrolled(self, horizon: int) -> np.ndarray:
        """Unroll the recursive forecast into per-step coefficients on the observed lags and a constant term."""
        lags = len(self.weights)
        *coefficients, constant_term = np.eye(lags + 1)
        for _ in range(horizon):
            coefficients.append(
                np.dot(self.weights, coefficients[-lags:])
                + self.intercept * constant_term
            )
        return np.array(coefficients[lags:])

    def roll_forward(self, series: DataFrame, horizon: int = HORIZON) -> DataFrame:
        """Return the ``forecast`` and ``slot`` of each future ``step``, skipping series shorter than the lag order."""
        lags = len(self.weights)
        lagged_df = series.filter(F.size("target") >= lags).withColumns(
            {
                "last": F.size("target") - 1,
                "known": F.array_append(tail("target", lags), 1.0),
            }
        )
        step_weights = nested_literal(
            self._unrolled(horizon).tolist(), "array<array<double>>"
        )[F.col("step") - 1]
        return explode_steps(lagged_df, horizon).select(
            "item_id",
            "step",
            slot_at(F.col("last") + F.col("step")).alias("slot"),
            dot(step_weights, "known").alias("forecast"),
        )

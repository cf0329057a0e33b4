"""Residuals, error metrics and diagnostic plot data for a fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import first_match
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.distributions import histogram
from timepoint.operators.normal_quantiles import with_normal_quantile
from timepoint.operators.ranking import with_position
from timepoint.regression.model import LinearModel


def residuals(model: LinearModel, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` with ``actual``, ``predicted`` and ``residual`` (actual minus predicted)."""
    actual = F.col(model.spec.label)
    residual = actual - F.col("predicted")
    return model.predict(df).select(
        *keep_cols, actual.alias("actual"), "predicted", residual.alias("residual")
    )


def identity_line(df: DataFrame, label_col: str = "actual") -> DataFrame:
    """Return one row with the label's minimum and maximum, the endpoints of the y = x reference line."""
    return df.agg(
        F.min(label_col).alias("actual_min"), F.max(label_col).alias("actual_max")
    )


def actual_vs_predicted(
    model: LinearModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`residuals` with the :func:`identity_line` endpoints added to every row."""
    endpoints = identity_line(df, model.spec.label).select(F.struct("*")).scalar()
    return (
        residuals(model, df, keep_cols)
        .withColumn("_ends", endpoints)
        .select("*", "_ends.*")
        .drop("_ends")
    )


def error_summary(residuals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute bias, RMSE and R-squared (relative to the group's mean label) per group of :func:`residuals`."""
    mse = F.avg(F.col("residual") * F.col("residual"))
    return residuals_df.groupBy(*group_cols).agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.avg("actual").alias("avg_actual"),
        F.stddev_pop("actual").alias("sd_actual"),
        F.avg("residual").alias("bias"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("actual"))).alias("r2"),
    )


def qq_normal(residuals_df: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return the normal Q-Q plot points of the residuals, with their least-squares line.

    Probabilities are the order statistic medians of Filliben (1975). ``tiebreak_col`` is only used
    to distribute tied residuals across tasks.
    """
    ranked_df = with_position(
        residuals_df.select("residual", tiebreak_col), ["residual", tiebreak_col]
    )
    row_count = ranked_df.count()
    position = F.col("position")
    last_probability = 0.5 ** (1 / max(row_count, 1))
    boundary_cases = [
        (position == row_count, last_probability),
        (position == 1, 1 - last_probability),
    ]
    points_df = ranked_df.withColumn(
        "probability",
        first_match(boundary_cases, (position - 0.3175) / (row_count + 0.365)),
    )
    points_df = with_normal_quantile(points_df, "probability").select(
        position, "probability", "normal_quantile", "residual"
    )
    regression_cols = "residual", "normal_quantile"
    slope, intercept = points_df.agg(
        F.regr_slope(*regression_cols), F.regr_intercept(*regression_cols)
    ).first()
    return points_df.withColumns(
        {
            "slope": F.lit(slope).cast("double"),
            "intercept": F.lit(intercept).cast("double"),
        }
    )


def residual_density(residuals_df: DataFrame, bins: int = 30) -> DataFrame:
    """Return a density histogram of the residuals. The input is scanned twice, so materialize it first."""
    return histogram(residuals_df, "residual", bins)

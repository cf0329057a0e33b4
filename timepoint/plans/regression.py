"""Lateness regression plans. Except in the full job, one entire period is held out as the test set."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import time_of_day_bin
from timepoint.jobs.explain import explain
from timepoint.operators.sampling import SAMPLE_SIZES, assign_consecutive_folds
from timepoint.regression import diagnostics, selection, studies
from timepoint.regression.encoding import FeatureEncoder
from timepoint.regression.features import LATENESS_FEATURES, prepare_model_rows
from timepoint.regression.model import LinearModel
from timepoint.regression.training import ModelParams, fit_linear
from timepoint.sources.tables import read_table, table_path
from timepoint.streaming.records import stream_scores
from timepoint.workspace import materialize, new_scratch_path

TEST_PERIOD = "new_year"
RIDGE_ALPHA = 0.001


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = F.when(F.col("dataset") == TEST_PERIOD, "test").otherwise("train")
    return prepare_model_rows(read_table(spark, data_dir, "labelled_stops")).withColumn(
        "split", split
    )


def _train_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("dataset") != TEST_PERIOD)


def _test_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("dataset") == TEST_PERIOD)


def _fit_ridge(df: DataFrame) -> LinearModel:
    return fit_linear(_train_split(df), LATENESS_FEATURES, RIDGE_ALPHA)


def _test_residuals(df: DataFrame) -> DataFrame:
    return materialize(
        diagnostics.residuals(_fit_ridge(df), _test_split(df), ["row_id"]).select(
            "row_id", "residual"
        )
    )


def explain_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression job and return train and test metrics for the best OLS and ridge hyperparameters."""
    return explain(
        spark,
        table_path(data_dir, "labelled_stops"),
        new_scratch_path(spark, "regression"),
    )


def fit_feature_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature encoders, and list the encoded features."""
    encoder = FeatureEncoder.fit(
        _train_split(_rows(spark, data_dir)), LATENESS_FEATURES
    )
    encoder.save(new_scratch_path(spark, "encoders"))
    return encoder.features()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every usable stop call as a sparse feature vector, with encoders fitted on the training set."""
    df = _rows(spark, data_dir)
    encoded_df = FeatureEncoder.fit(_train_split(df), LATENESS_FEATURES).transform(df)
    label = F.col(LATENESS_FEATURES.label).alias("label")
    return encoded_df.select(
        "row_id", "split", label, "width", "positions", "feature_values"
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an ordinary least squares fit on all predictors."""
    return fit_linear(
        _train_split(_rows(spark, data_dir)), LATENESS_FEATURES
    ).coefficient_table()


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's coefficients, ranked by how much they increase predicted lateness."""
    return _fit_ridge(_rows(spark, data_dir)).coefficient_table()


def grid_search_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Return train and validation R-squared per parameter set over consecutive folds, flagging the best sets."""
    train_df = assign_consecutive_folds(
        _train_split(_rows(spark, data_dir)), "row_id", folds
    )
    search = selection.grid_search(
        train_df, LATENESS_FEATURES, range(1, folds + 1), selection.build_param_grid()
    )
    return search.table(spark)


def eliminate_weak_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's errors at each step of backward elimination, dropping the weakest predictor first."""
    return studies.eliminate_predictors(
        _rows(spark, data_dir), LATENESS_FEATURES, RIDGE_ALPHA
    )


def extra_predictor_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether occupancy or a route variant by time-of-day interaction improves the ridge model."""
    candidates = ("capacity_bucket", "variant_by_time_of_day")
    three_hour_bin = time_of_day_bin("timetable_time", minutes=180)
    df = _rows(spark, data_dir).withColumn(
        "variant_by_time_of_day", F.concat_ws(" ", three_hour_bin, "route_variant")
    )
    spec = replace(LATENESS_FEATURES, onehot=(*LATENESS_FEATURES.onehot, *candidates))
    return studies.compute_candidate_gains(df, spec, candidates, RIDGE_ALPHA)


def sample_size_learning_curve(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = SAMPLE_SIZES
) -> DataFrame:
    """Compute OLS and ridge learning curves, comparing fits on samples with fits on the full training set."""
    param_sets = [ModelParams(), ModelParams(RIDGE_ALPHA)]
    return studies.compute_learning_curve(
        _rows(spark, data_dir), LATENESS_FEATURES, sizes, param_sets, "row_id"
    )


def score_new_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the ridge model, then return its predictions and residuals for the held-out period."""
    df = _rows(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    _fit_ridge(df).save(model_path)
    return diagnostics.actual_vs_predicted(
        LinearModel.load(spark, model_path), _test_split(df), ["row_id"]
    )


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stop calls, including unlabelled ones, and score them with the saved ridge model."""
    model_path = new_scratch_path(spark, "model")
    _fit_ridge(_rows(spark, data_dir)).save(model_path)
    return stream_scores(
        spark,
        table_path(data_dir, "labelled_stops"),
        model_path,
        new_scratch_path(spark, "scores"),
    )


def regression_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's bias, RMSE and R-squared per split and route."""
    df = _rows(spark, data_dir)
    group_cols = ["split", "route"]
    return diagnostics.error_summary(
        diagnostics.residuals(_fit_ridge(df), df, group_cols), group_cols
    )


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for all of the ridge model's test residuals."""
    return diagnostics.qq_normal(_test_residuals(_rows(spark, data_dir)), "row_id")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin density histogram of the ridge model's test residuals."""
    return diagnostics.residual_density(_test_residuals(_rows(spark, data_dir)))

"""Exploratory lateness queries. Chart data uses only stop events with no null values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions import times
from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.jobs.explore import explore
from timepoint.operators import correlation, distributions, profiles
from timepoint.operators.columns import drop_incomplete, frequency_table
from timepoint.operators.records import add_lateness_bucket, timed_records
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import materialize, new_scratch_path


def _read_complete_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(read_table(spark, data_dir, "labelled_stops"))


def explore_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job: lateness by time of day and bus type, and the worst suburbs and routes."""
    return explore(
        spark,
        table_path(data_dir, "labelled_stops"),
        new_scratch_path(spark, "exploration"),
    )


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lateness per 15-minute slot of the day, directly from raw records."""
    timed_df = timed_records(read_table(spark, data_dir, "stop_records"))
    return profiles.time_of_day_profile(timed_df, F.col("scheduled_minute"))


def sampled_time_profile(
    spark: SparkSession, data_dir: str, size: int = 50_000
) -> DataFrame:
    """Estimate the time-of-day profile from a sample, with standard errors."""
    return profiles.sampled_time_profile(
        read_table(spark, data_dir, "labelled_stops"), size, "row_id"
    )


def bus_type_bucket_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop events per bus type, pivoted to one column per lateness bucket."""
    group_cols = "bus_configuration", "lateness_bucket"
    counts_df = frequency_table(
        add_lateness_bucket(read_table(spark, data_dir, "labelled_stops")), *group_cols
    )
    return profiles.pivot_counts(counts_df, *group_cols, profiles.BUCKET_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each numeric and time variable."""
    return profiles.describe_variables(_read_complete_calls(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lateness per day of week with a normal-approximation 95% confidence interval."""
    return profiles.weekday_profile(
        profiles.weekday_counts(_read_complete_calls(spark, data_dir))
    )


def weekday_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lateness per day of week with a 95% confidence interval from 1,000 bootstrap resamples."""
    return profiles.weekday_bootstrap(
        profiles.weekday_counts(_read_complete_calls(spark, data_dir))
    )


def weekday_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and standard deviation of lateness per day of week and minute."""
    counts_df = profiles.weekday_counts(
        _read_complete_calls(spark, data_dir), by_minute=True
    )
    return profiles.weekday_minute_profile(counts_df)


def weekend_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend (Saturday and Sunday) and weekday lateness per dataset and scheduled hour."""
    events_df = read_table(spark, data_dir, "labelled_stops")
    valid_df = drop_incomplete(
        events_df, ["calendar_date", "timetable_time", LATENESS_COLUMN]
    )
    is_weekend = times.weekend_flag(times.day_of_week("calendar_date", "mon")) == 1
    group_cols = ["dataset", F.hour("timetable_time").alias("timetable_hr")]
    metric_cols = [
        f"{day_type}_{metric}"
        for metric in ("records", "lateness")
        for day_type in ("weekday", "weekend")
    ]
    comparison_df = profiles.compare_lateness(
        valid_df, group_cols, is_weekend, ("weekend", "weekday"), "weekend_gap"
    )
    return comparison_df.select("dataset", "timetable_hr", *metric_cols, "weekend_gap")


def lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop events in 40 equal-width lateness bins."""
    counts_df = materialize(
        frequency_table(_read_complete_calls(spark, data_dir), LATENESS_COLUMN)
    )
    return distributions.histogram(
        counts_df, LATENESS_COLUMN, weight=RECORD_COUNT_COLUMN
    ).drop("total", "density")


def lateness_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of lateness, scaled to overlay the histogram."""
    return distributions.kernel_density(
        _read_complete_calls(spark, data_dir), LATENESS_COLUMN
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric and derived time variables."""
    return profiles.correlate_variables(_read_complete_calls(spark, data_dir))


def screen_collinear_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric predictors by correlation with lateness, screening out those collinear with a stronger one."""
    variables_df = profiles.add_time_variables(_read_complete_calls(spark, data_dir))
    candidate_cols = [
        name for name in profiles.NUMERIC_VARIABLES if name != LATENESS_COLUMN
    ]
    return correlation.screen_predictors(
        variables_df, candidate_cols, LATENESS_COLUMN, coarse=profiles.TIME_VARIABLES
    )

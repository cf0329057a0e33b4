"""Lateness aggregates by time, location and vehicle for the exploratory charts.

Operators whose first argument is ``counts`` expect a frequency table of ``lateness_minutes`` that
includes their grouping columns, so that several of them can share a single scan.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions import times, weighted
from timepoint.functions.common import ColumnOrName, first_match
from timepoint.functions.draws import SEED
from timepoint.functions.lateness import ALL_BUCKETS, LATENESS_COLUMN, bucketize
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import drop_incomplete, frequency_table, union_all
from timepoint.operators.correlation import correlation_matrix
from timepoint.operators.distributions import bootstrap_mean_interval, describe
from timepoint.operators.ranking import top_k
from timepoint.operators.records import CYCLICAL_FEATURES, add_calendar_features
from timepoint.operators.sampling import with_sample_flag

STORED_NUMERIC_COLUMNS = (
    "transit_stop",
    "transit_stop_sequence",
    "seated_capacity",
    "standing_capacity",
    "total_capacity",
    LATENESS_COLUMN,
)
STORED_TIME_COLUMNS = ("calendar_date", "timetable_time")
TIME_VARIABLES = (
    "is_weekend",
    *CYCLICAL_FEATURES,
    "time_seconds",
    "time_bin",
    "hour_of_day",
)
NUMERIC_VARIABLES = (*STORED_NUMERIC_COLUMNS, *TIME_VARIABLES)

OVERVIEW_SECTIONS = {
    "time_of_day": ["time_bin"],
    "suburb": ["suburb"],
    "route": ["route"],
    "bus_type": ["bus_configuration", "bucket"],
}
BUCKET_COLUMNS = dict(
    zip(
        ALL_BUCKETS,
        (
            "early",
            "on_time",
            "late_1_5",
            "late_5_15",
            "late_15_30",
            "late_over_30",
            "unknown",
        ),
    )
)


def add_time_variables(
    stop_calls: DataFrame, week_start: times.WeekStart = "sun"
) -> DataFrame:
    """Add the :data:`TIME_VARIABLES`, derived from the date and the scheduled time."""
    return add_calendar_features(stop_calls, week_start).withColumns(
        {
            "time_seconds": times.seconds_since_midnight("timetable_time"),
            "time_bin": times.time_of_day_bin("timetable_time"),
            "hour_of_day": times.fractional_hour("timetable_time"),
        }
    )


def describe_variables(
    complete_calls: DataFrame, week_start: times.WeekStart = "sun"
) -> DataFrame:
    """Compute summary statistics for every stored and derived variable of complete stop calls.

    Stored columns are aggregated to value counts first, so derived variables are computed once per distinct time.
    """
    stored_columns = (*STORED_NUMERIC_COLUMNS, *STORED_TIME_COLUMNS)
    counts = complete_calls.groupingSets(
        [[name] for name in stored_columns], *stored_columns
    ).agg(F.count("*").alias(RECORD_COUNT_COLUMN))
    is_weekend_or_null = F.when(F.isnotnull("calendar_date"), F.col("is_weekend"))
    variables_df = add_time_variables(counts, week_start).withColumn(
        "is_weekend", is_weekend_or_null
    )
    return describe(
        variables_df,
        (*NUMERIC_VARIABLES, *STORED_TIME_COLUMNS),
        weight=RECORD_COUNT_COLUMN,
    )


def correlate_variables(
    complete_calls: DataFrame, week_start: times.WeekStart = "sun"
) -> DataFrame:
    """Compute pairwise correlations between the stored and derived variables of complete stop calls."""
    return correlation_matrix(
        add_time_variables(complete_calls, week_start),
        NUMERIC_VARIABLES,
        coarse=TIME_VARIABLES,
    )


def run_summary(features_df: DataFrame) -> DataFrame:
    """Count records overall, per lateness bucket and per period, as ``section``, ``label``, ``records``."""
    section_labels = F.create_map(
        F.lit("total"),
        F.lit("all"),
        F.lit("bucket"),
        "lateness_bucket",
        F.lit("dataset"),
        "dataset",
    )
    counts = frequency_table(features_df, "dataset", "lateness_bucket")
    section_counts = counts.select(
        F.explode(section_labels).alias("section", "label"), RECORD_COUNT_COLUMN
    )
    zero_total_df = features_df.sparkSession.sql("SELECT 'total', 'all', 0")
    return (
        section_counts.union(zero_total_df)
        .groupBy("section", "label")
        .agg(weighted.count().alias(RECORD_COUNT_COLUMN))
    )


def mean_lateness(stop_calls: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Compute the number of ``records`` and the ``avg_lateness`` per group."""
    return stop_calls.groupBy(*by).agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.avg(LATENESS_COLUMN).alias("avg_lateness"),
    )


def time_of_day_profile(
    stop_calls: DataFrame, minute_of_day: Column, bin_minutes: int = times.SLOT_MINUTES
) -> DataFrame:
    """Compute mean lateness per time-of-day bin, based on each stop call's scheduled ``minute_of_day``."""
    bin_stats = mean_lateness(
        stop_calls, F.floor(minute_of_day / bin_minutes).alias("time_bin")
    )
    return bin_stats.select(
        "time_bin",
        times.bin_label("time_bin", bin_minutes).alias("bin_label"),
        RECORD_COUNT_COLUMN,
        "avg_lateness",
    )


def sampled_time_profile(
    stop_calls: DataFrame, sample_size: int, key: str, seed: int = SEED
) -> DataFrame:
    """Estimate the time-of-day profile, with standard errors, from about ``sample_size`` sampled stop calls."""
    flagged_df = with_sample_flag(
        drop_incomplete(stop_calls, ["timetable_time", LATENESS_COLUMN]),
        sample_size,
        key,
        seed,
    )
    sampled_lateness = F.when(F.col("sampled"), F.col(LATENESS_COLUMN))
    return flagged_df.groupBy(
        times.time_of_day_bin("timetable_time").alias("time_bin")
    ).agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.count(sampled_lateness).alias("sampled"),
        F.avg(sampled_lateness).alias("avg_lateness"),
        F.try_divide(
            F.stddev_samp(sampled_lateness), F.sqrt(F.count(sampled_lateness))
        ).alias("std_error"),
    )


def overview_groups(stop_calls: DataFrame) -> DataFrame:
    """Compute mean lateness per 15-minute bin, suburb, route and (bus type, bucket) pair in a single scan."""
    binned_df = stop_calls.withColumns(
        {
            "time_bin": times.time_of_day_bin("timetable_time"),
            "bucket": bucketize(LATENESS_COLUMN),
        }
    )
    grouping_sets = list(OVERVIEW_SECTIONS.values())
    section = first_match(
        (F.grouping(keys[0]) == 0, name) for name, keys in OVERVIEW_SECTIONS.items()
    )
    group_stats = binned_df.groupingSets(
        grouping_sets, *chain.from_iterable(grouping_sets)
    ).agg(
        section.alias("section"),
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.avg(LATENESS_COLUMN).alias("avg_lateness"),
    )
    label = F.coalesce(
        times.bin_label("time_bin"), "suburb", "route", "bus_configuration"
    )
    return group_stats.select(
        "section", label.alias("label"), "bucket", RECORD_COUNT_COLUMN, "avg_lateness"
    )


def overview_tables(
    group_stats: DataFrame, num_worst: int = 20, num_most_common: int = 10
) -> DataFrame:
    """Rank :func:`overview_groups` output: time bins in order, worst suburbs and routes, top (bus type, bucket) pairs."""
    tiebreakers = [F.asc_nulls_last("label"), F.asc_nulls_last("bucket")]
    lateness_desc = [F.desc_nulls_last("avg_lateness"), *tiebreakers]
    num_bins_with_null = times.SLOTS_PER_DAY + 1
    ranking_specs = {
        "time_of_day": (tiebreakers, num_bins_with_null),
        "suburb": (lateness_desc, num_worst),
        "route": (lateness_desc, num_worst),
        "bus_type": ([F.desc(RECORD_COUNT_COLUMN), *tiebreakers], num_most_common),
    }
    ranked_dfs = (
        top_k(group_stats.filter(F.col("section") == name), order, k)
        for name, (order, k) in ranking_specs.items()
    )
    return union_all(ranked_dfs).select(
        "section", "position", "label", "bucket", RECORD_COUNT_COLUMN, "avg_lateness"
    )


def pivot_counts(
    counts: DataFrame, index: str, pivot_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot to one count column per value in ``aliases``, named by its alias. Missing combinations are null, not 0."""
    count_exprs = [
        F.sum(F.when(F.col(pivot_col) == value, F.col(RECORD_COUNT_COLUMN))).alias(name)
        for value, name in aliases.items()
    ]
    return counts.groupBy(index).agg(*count_exprs)


def weekday_counts(stop_calls: DataFrame, by_minute: bool = False) -> DataFrame:
    """Build a frequency table of lateness per ``day_name`` and, optionally, scheduled ``minute_of_day``."""
    minute_cols = (
        [times.minute_of_day("timetable_time").alias("minute_of_day")]
        if by_minute
        else []
    )
    return frequency_table(
        stop_calls,
        times.day_name("calendar_date").alias("day_name"),
        *minute_cols,
        LATENESS_COLUMN,
    )


def weekday_profile(counts: DataFrame, confidence_level: float = 0.95) -> DataFrame:
    """Compute mean lateness per weekday with a normal-approximation confidence interval."""
    weekday_stats = counts.groupBy("day_name").agg(
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.mean(LATENESS_COLUMN).alias("avg_lateness"),
        weighted.weighted_stddev(LATENESS_COLUMN).alias("sd_lateness"),
    )
    margin = (
        round(NormalDist().inv_cdf((1 + confidence_level) / 2), 6)
        * F.col("sd_lateness")
        / F.sqrt(RECORD_COUNT_COLUMN)
    )
    return weekday_stats.withColumns(
        {
            "ci_low": F.col("avg_lateness") - margin,
            "ci_high": F.col("avg_lateness") + margin,
        }
    )


def weekday_bootstrap(counts: DataFrame) -> DataFrame:
    """Compute mean lateness per weekday with a 95% bootstrap confidence interval."""
    intervals = bootstrap_mean_interval(
        counts, ["day_name"], LATENESS_COLUMN, weight=RECORD_COUNT_COLUMN
    )
    return intervals.withColumnRenamed("mean", "avg_lateness")


def weekday_minute_profile(counts: DataFrame) -> DataFrame:
    """Compute the exact median and sample standard deviation of lateness per weekday and minute of the day."""
    return counts.groupBy("day_name", "minute_of_day").agg(
        (F.col("minute_of_day") / 60).alias("hour_of_day"),
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.quantile(LATENESS_COLUMN, 0.5).alias("median_lateness"),
        weighted.weighted_stddev(LATENESS_COLUMN).alias("sd_lateness"),
    )


def compare_lateness(
    stop_calls: DataFrame,
    by: Sequence[ColumnOrName],
    condition: Column,
    cohort_names: tuple[str, str],
    diff_col: str,
) -> DataFrame:
    """Compute the count and mean lateness of stop calls that do and do not meet a condition, and the difference in means."""
    cohort_filters = dict(zip(cohort_names, (condition, ~condition)))
    cohort_lateness = {
        name: F.when(predicate, F.col(LATENESS_COLUMN))
        for name, predicate in cohort_filters.items()
    }
    group_stats = stop_calls.groupBy(*by).agg(
        *(
            F.count(value).alias(f"{name}_records")
            for name, value in cohort_lateness.items()
        ),
        *(
            F.avg(value).alias(f"{name}_lateness")
            for name, value in cohort_lateness.items()
        ),
    )
    return group_stats.withColumn(
        diff_col,
        F.col(f"{cohort_names[0]}_lateness") - F.col(f"{cohort_names[1]}_lateness"),
    )

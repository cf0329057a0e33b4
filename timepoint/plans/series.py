"""Queries that resample stop events into 15-minute time series, then parse, split and window them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import MINUTES_PER_DAY
from timepoint.jobs.series import build_series, merge_slots, read_slots
from timepoint.operators import series, windows
from timepoint.operators.columns import iter_period_labels
from timepoint.operators.ranking import top_k
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import materialize, new_scratch_path

# Lags in 15-minute slots: 15 minutes, 1 hour, 3 hours, 12 hours, 1 day and 1 week.
AUTOCORRELATION_LAGS = (1, 4, 12, 48, 96, 672)


def _read_observed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample_mean(
        series.series_observations(read_table(spark, data_dir, "labelled_stops"))
    )


def _read_deduplicated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.first_per_item(read_table(spark, data_dir, "packed_series"))


def build_series_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one packed series per route variant and suburb, split into train and test by start time."""
    return build_series(
        spark, table_path(data_dir, "labelled_stops"), new_scratch_path(spark, "series")
    )


def merge_series_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each collection period into a stored table of slot means and return the table."""
    slots_path = new_scratch_path(spark, "slots")
    for dataset in iter_period_labels(read_table(spark, data_dir, "labelled_stops")):
        merge_slots(spark, table_path(data_dir, "labelled_stops"), slots_path, dataset)
    return read_slots(spark, slots_path)


def sort_series_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to observations in item and time order, for export to time series tools."""
    return series.sort_observations(
        series.series_observations(read_table(spark, data_dir, "labelled_stops"))
    )


def series_filled_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series in long format, flagging slots as observed or forward-filled."""
    return series.fill_gaps(
        series.filter_min_observations(_read_observed_slots(spark, data_dir))
    )


def series_segments(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Split series into segments at long gaps, so values aren't forward-filled across collection periods."""
    slots_df = series.filter_min_observations(_read_observed_slots(spark, data_dir))
    segments_df = series.pack_series(slots_df, max_gap_minutes=max_gap_minutes)
    return segments_df.select(
        "item_id", "segment", "start_time", "observed_slots", "target"
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item has enough observations for a series, and the share of slots to be filled."""
    return series.gap_report(_read_observed_slots(spark, data_dir))


def parse_series_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse series stored as text into typed columns and flag malformed rows."""
    parsed_df = windows.parse_series(read_table(spark, data_dir, "series_text"))
    return parsed_df.select(
        "row_id", "item_id", "start_time", "target", "n_values", "status"
    )


def unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's packed series into one timestamped row per value."""
    return windows.unpack_series(_read_deduplicated_series(spark, data_dir))


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of the lateness series at lags from 15 minutes to one week."""
    return windows.autocorrelation(
        _read_deduplicated_series(spark, data_dir), AUTOCORRELATION_LAGS
    )


def series_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split packed series into train and test sets at the 0.8 quantile of their start times."""
    start_times_df = read_table(spark, data_dir, "packed_series").select(
        "item_id", "row_id", "start"
    )
    return windows.split_by_start(
        materialize(windows.first_per_item(start_times_df))
    ).drop("row_id")


def first_series_contexts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Preview the forecast context window (most recent values) of the first ``count`` items."""
    series_df = read_table(spark, data_dir, "packed_series").withColumn(
        "n_values", F.size("target")
    )
    contexts_df = windows.first_per_item(windows.context_tail(series_df))
    return top_k(contexts_df, ["item_id"], count).select(
        "position", "item_id", "n_values", "context"
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each series into training windows of 60 to 96 past values and 12 future values."""
    return windows.training_windows(_read_deduplicated_series(spark, data_dir)).drop(
        "freq"
    )


def backtest_windows(
    spark: SparkSession,
    data_dir: str,
    horizon: int = windows.HORIZON,
    offset: int | None = None,
    rolls: int = 1,
) -> DataFrame:
    """Hold out the end of each series as ground truth, paired with all preceding history."""
    return windows.backtest_windows(
        _read_deduplicated_series(spark, data_dir), horizon, offset, rolls
    ).drop("freq")

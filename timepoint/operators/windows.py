"""Slice packed time series into context, training and backtest windows for forecasting.

Each series is a single row, so only :func:`first_per_item` shuffles series values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions import times
from timepoint.functions.arrays import array_mean, dot, tail
from timepoint.functions.common import first_match
from timepoint.functions.text import parse_number_list
from timepoint.operators.quantiles import time_quantile

# Lengths in 15-minute slots: a 3-hour horizon, with 12 hours of context for zero-shot models or 24 for trained ones.
HORIZON = 12
ZERO_SHOT_CONTEXT = 48
TRAINING_CONTEXT = 96
MIN_PAST = 60

TRAINING_SHARE = 0.8


def _slot_minutes() -> Column:
    return F.regexp_extract("freq", r"\A(\d+)min\z", 1).try_cast("bigint")


def season_length(series_df: DataFrame) -> Column:
    """Return the slots per day (at least 1) for each row's ``freq``, falling back to the default slot length."""
    slot_minutes = (
        F.nullifzero(_slot_minutes()) if "freq" in series_df.columns else F.lit(None)
    )
    return F.greatest(
        (
            times.MINUTES_PER_DAY / F.coalesce(slot_minutes, F.lit(times.SLOT_MINUTES))
        ).cast("int"),
        F.lit(1),
    )


def slot_at(position: Column) -> Column:
    """Return the wall-clock time at a 0-based position in a series, based on its ``start`` and ``freq``."""
    return times.add_minutes(times.parse_time("start"), position * _slot_minutes())


def first_per_item(series_df: DataFrame) -> DataFrame:
    """Deduplicate by item, keeping the lowest ``row_id`` or, among rows without one, the earliest ``start``.

    Duplicates are dropped map-side. Truncate long columns first to keep the shuffle small.
    """
    row_struct = F.struct(*(name for name in series_df.columns if name != "item_id"))
    deduplicated_df = series_df.groupBy("item_id").agg(
        F.min_by(row_struct, F.struct("row_id", "start")).alias("_row")
    )
    return deduplicated_df.select("item_id", "_row.*")


def parse_series(text_df: DataFrame) -> DataFrame:
    """Parse series stored as strings and add a ``status`` with each row's first validation error, or ``ok``."""
    parsed_df = text_df.withColumns(
        {"start_time": times.parse_time("start"), "target": parse_number_list("target")}
    )
    error_cases = [
        (F.isnull("item_id"), "no_item"),
        (F.isnull("start_time"), "bad_start"),
        (F.isnull("target"), "bad_target"),
        (F.array_size("target") == 0, "empty"),
    ]
    return parsed_df.withColumns(
        {"n_values": F.array_size("target"), "status": first_match(error_cases, "ok")}
    )


def parse_valid_series(text_df: DataFrame, last: int | None = None) -> DataFrame:
    """Parse rows with an ``item_id`` and a valid, non-empty ``target``, optionally keeping only the ``last`` values."""
    values = parse_number_list("target", last)
    # explode(array(...)) parses the list once; a filter on a plain column would be pushed down and parse it again.
    parsed_df = text_df.filter(F.isnotnull("item_id")).withColumn(
        "target", F.explode(F.array(values))
    )
    return parsed_df.filter(F.array_size("target") > 0)


def unpack_series(series_df: DataFrame) -> DataFrame:
    """Explode each series into one row per value, with its 0-based ``position`` and ``slot`` timestamp."""
    parsed_df = series_df.withColumns(
        {"start_time": times.parse_time("start"), "minutes": _slot_minutes()}
    )
    exploded_df = parsed_df.select(
        "item_id",
        "start_time",
        "minutes",
        F.posexplode("target").alias("position", "value"),
    )
    slot = times.add_minutes("start_time", F.col("position") * F.col("minutes"))
    return exploded_df.select("item_id", "position", slot.alias("slot"), "value")


def split_by_start(
    series_df: DataFrame, train_fraction: float = TRAINING_SHARE
) -> DataFrame:
    """Add ``split``: ``train`` for series starting at or before the ``train_fraction`` quantile, else ``test``.

    Ties can put more than ``train_fraction`` of the series in the training set. ``start`` is scanned
    several times, so pass a materialized DataFrame.
    """
    start = times.parse_time("start")
    cutoff = time_quantile(series_df, start, train_fraction)
    is_train = start <= F.lit(cutoff and cutoff.isoformat()).cast("timestamp_ntz")
    return series_df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def context_tail(series_df: DataFrame, length: int = ZERO_SHOT_CONTEXT) -> DataFrame:
    """Replace ``target`` with ``context``: its last ``length`` values, or the whole series if shorter."""
    return series_df.withColumn("context", tail("target", length)).drop("target")


def training_windows(
    series_df: DataFrame,
    context: int = TRAINING_CONTEXT,
    horizon: int = HORIZON,
    min_past: int = MIN_PAST,
    stride: int | None = None,
) -> DataFrame:
    """Build sliding windows of ``past`` and ``future`` values, split at a ``cut`` that advances by ``stride``.

    The stride defaults to the horizon, so the ``future`` windows are contiguous and do not overlap.
    """
    last_cut = F.size("target") - horizon
    cuts = F.when(
        last_cut >= min_past,
        F.sequence(F.lit(min_past), last_cut, F.lit(stride or horizon)),
    )
    cut = F.col("cut")
    past_length = F.least(cut, F.lit(context))
    return series_df.withColumn("cut", F.explode(cuts)).select(
        "item_id",
        "cut",
        F.slice("target", cut - past_length + 1, past_length).alias("past"),
        F.slice("target", cut + 1, horizon).alias("future"),
        "freq",
    )


def backtest_windows(
    series_df: DataFrame,
    horizon: int = HORIZON,
    offset: int | None = None,
    rolls: int = 1,
) -> DataFrame:
    """Build rolling-origin backtest windows of ``history`` and ``actual`` values, one per 0-based ``roll``.

    The first forecast origin is ``offset`` values into the series, counted from the end if negative; by
    default the last roll ends with the series. Each roll advances by the horizon. Series with no history
    at the first origin are dropped, as are rolls that would extend past the end.
    """
    offset = -horizon * rolls if offset is None else offset
    first_origin = F.size("target") + offset if offset < 0 else F.lit(offset)
    rolls_df = series_df.filter(first_origin > 0).withColumn(
        "roll", F.explode(F.lit(list(range(rolls))))
    )
    origin = first_origin + F.col("roll") * horizon
    return rolls_df.filter(origin + horizon <= F.size("target")).select(
        "item_id",
        "roll",
        slot_at(origin).alias("forecast_start"),
        F.slice("target", 1, origin).alias("history"),
        F.slice("target", origin + 1, horizon).alias("actual"),
        "freq",
    )


def autocorrelation(series_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute the mean and standard deviation of the sample autocorrelation across series for each ``lag``.

    Only non-constant series longer than the lag are included. A peak at one day or one week
    indicates seasonality that a forecast can use.
    """
    non_constant_df = series_df.filter(F.array_min("target") < F.array_max("target"))
    # explode(array(...)) computes the mean once; inlined into the lambda, it would be recomputed per element.
    with_mean_df = non_constant_df.select(
        "target", F.explode(F.array(array_mean("target"))).alias("mean")
    )
    centred_df = with_mean_df.select(
        F.transform("target", lambda value: value - F.col("mean")).alias("centred")
    )
    lagged_df = centred_df.withColumn("scatter", dot("centred", "centred")).withColumn(
        "lag", F.explode(F.lit(list(lags)))
    )
    num_pairs = F.size("centred") - F.col("lag")
    autocorr = F.try_divide(
        dot(
            F.slice("centred", 1, num_pairs),
            F.slice("centred", F.col("lag") + 1, num_pairs),
        ),
        "scatter",
    )
    return (
        lagged_df.filter(num_pairs > 0)
        .select("lag", autocorr.alias("r"))
        .groupBy("lag")
        .agg(
            F.count("r").alias("n_items"),
            F.avg("r").alias("avg_r"),
            F.stddev_samp("r").alias("sd_r"),
        )
    )

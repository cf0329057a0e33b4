"""Resample irregular stop events into regular time series, one per route variant and suburb.

Events are averaged into time slots before any grouping by item. Even a skewed item then has at
most one row per slot, which bounds the size of every window partition and array in this module.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.functions import times
from timepoint.functions.arrays import repeat_elements, run_lengths
from timepoint.functions.common import ColumnOrName
from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.functions.text import series_key
from timepoint.functions.times import SLOT_MINUTES
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import drop_incomplete
from timepoint.operators.ranking import with_group_position

ITEM_PARTS = ("route_variant", "suburb")
SERIES_INPUTS = (
    *ITEM_PARTS,
    "timetable_time",
    LATENESS_COLUMN,
    "seated_capacity",
    "standing_capacity",
)
MIN_OBSERVED_SLOTS = 10
_SLOT_CHUNK_SIZE = 4096


def _item_time_window() -> WindowSpec:
    return Window.partitionBy("item_id").orderBy("slot")


def slots_between(
    start: ColumnOrName, end: ColumnOrName, slot_minutes: int = SLOT_MINUTES
) -> Column:
    """Return the number of whole slots from ``start`` to ``end``."""
    return F.floor(times.seconds_between(start, end) / (60 * slot_minutes))


def series_observations(events_df: DataFrame) -> DataFrame:
    """Drop stop events missing any of :data:`SERIES_INPUTS` and add ``item_id``."""
    return drop_incomplete(events_df, SERIES_INPUTS).withColumn(
        "item_id", series_key(ITEM_PARTS)
    )


def sort_observations(observations_df: DataFrame, key_col: str = "row_id") -> DataFrame:
    """Number observations by item, time and key, adding a global ``position`` and a per-item ``item_position``."""
    passthrough_cols = [key_col, "timetable_time", LATENESS_COLUMN]
    selected_df = observations_df.select("item_id", *passthrough_cols)
    numbered_df = with_group_position(
        selected_df, "item_id", ["timetable_time", key_col], "item_position"
    )
    return numbered_df.select("position", "item_id", "item_position", *passthrough_cols)


def resample_mean(
    observations_df: DataFrame, slot_minutes: int = SLOT_MINUTES
) -> DataFrame:
    """Aggregate lateness per item and observed slot into a count (``records``), sum (``minutes``) and mean (``value``)."""
    slotted_df = observations_df.select(
        "item_id",
        times.slot_start("timetable_time", slot_minutes).alias("slot"),
        LATENESS_COLUMN,
    )
    slots_df = slotted_df.groupBy("item_id", "slot").agg(
        F.count("*").alias(RECORD_COUNT_COLUMN), F.sum(LATENESS_COLUMN).alias("minutes")
    )
    return slots_df.withColumn("value", F.col("minutes") / F.col(RECORD_COUNT_COLUMN))


def filter_min_observations(
    slots_df: DataFrame, min_slots: int = MIN_OBSERVED_SLOTS
) -> DataFrame:
    """Keep items with at least ``min_slots`` observed slots. Apply before gap filling, which multiplies rows."""
    item_window = _item_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted_df = slots_df.withColumn("_observed", F.count("*").over(item_window))
    return counted_df.filter(F.col("_observed") >= min_slots).drop("_observed")


def fill_gaps(
    slots_df: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    max_gap_minutes: int | None = None,
) -> DataFrame:
    """Forward-fill missing slots between each item's first and last observation.

    Gaps between observations more than ``max_gap_minutes`` apart are left unfilled.
    """
    with_next_df = slots_df.withColumn(
        "_next", F.lead("slot").over(_item_time_window())
    )
    gap_end = times.add_minutes("_next", -slot_minutes)
    if max_gap_minutes is not None:
        gap_end = F.when(
            times.seconds_between("slot", "_next") <= 60 * max_gap_minutes, gap_end
        )
    fill_end = F.coalesce(gap_end, "slot")
    # Fill gaps in chunks so that an outlier date far in the future cannot produce one huge array.
    chunk_interval = times.minutes_interval(slot_minutes * _SLOT_CHUNK_SIZE)
    chunks_df = with_next_df.withColumn(
        "_from", F.explode(F.sequence("slot", fill_end, chunk_interval))
    )
    chunk_end = F.least(
        times.add_minutes("_from", slot_minutes * (_SLOT_CHUNK_SIZE - 1)), fill_end
    )
    filled_df = chunks_df.withColumn(
        "filled",
        F.explode(F.sequence("_from", chunk_end, times.minutes_interval(slot_minutes))),
    )
    is_observed = F.col("filled") == F.col("slot")
    return filled_df.select(
        "item_id",
        F.col("filled").alias("slot"),
        "value",
        F.when(is_observed, F.col(RECORD_COUNT_COLUMN))
        .otherwise(0)
        .alias(RECORD_COUNT_COLUMN),
        is_observed.alias("observed"),
    )


def _with_segment(slots_df: DataFrame, max_gap_minutes: int | None) -> DataFrame:
    if max_gap_minutes is None:
        return slots_df.withColumn("segment", F.lit(1))
    gap_seconds = times.seconds_between(F.lag("slot").over(_item_time_window()), "slot")
    flagged_df = slots_df.withColumn("_breaks", gap_seconds > 60 * max_gap_minutes)
    cumulative_window = _item_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged_df.withColumn(
        "segment", (F.count_if("_breaks").over(cumulative_window) + 1).cast("int")
    )


def pack_runs(
    slots_df: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    max_gap_minutes: int | None = None,
) -> DataFrame:
    """Return one row per item and segment, with the series run-length encoded as ``values`` and ``runs``.

    The encoding is no larger than the observations, so store or shuffle it and call :func:`expand_runs` last.
    Without ``max_gap_minutes``, each item has a single segment.
    """
    observation = F.struct(
        times.slot_number("slot", slot_minutes).alias("number"), "value"
    )
    packed_df = (
        _with_segment(slots_df, max_gap_minutes)
        .groupBy("item_id", "segment")
        .agg(
            F.min("slot").alias("start_time"),
            F.sort_array(F.collect_list(observation)).alias("observed"),
        )
    )
    return packed_df.select(
        "item_id",
        "segment",
        "start_time",
        times.format_time("start_time").alias("start"),
        F.lit(f"{slot_minutes}min").alias("freq"),
        F.size("observed").alias("observed_slots"),
        F.col("observed.value").alias("values"),
        run_lengths("observed.number").alias("runs"),
    )


def filter_packed_min_observations(
    packed_df: DataFrame, min_slots: int = MIN_OBSERVED_SLOTS
) -> DataFrame:
    """Filter single-segment packed series like :func:`filter_min_observations`, without a window function."""
    return packed_df.filter(F.col("observed_slots") >= min_slots)


def expand_runs(packed_df: DataFrame) -> DataFrame:
    """Decode ``values`` and ``runs`` into a ``target`` array with one value per slot."""
    return packed_df.withColumn("target", repeat_elements("values", "runs")).drop(
        "values", "runs"
    )


def pack_series(
    slots_df: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    max_gap_minutes: int | None = None,
) -> DataFrame:
    """Build a forward-filled ``target`` array per item and segment, without exploding to one row per slot."""
    return expand_runs(pack_runs(slots_df, slot_minutes, max_gap_minutes))


def gap_report(
    slots_df: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    min_slots: int = MIN_OBSERVED_SLOTS,
) -> DataFrame:
    """Report whether each item has enough observed slots for a series and how much would be forward-filled."""
    gap_slots = (
        slots_between(F.lag("slot").over(_item_time_window()), "slot", slot_minutes) - 1
    )
    observed_slots = F.count("*")
    total_slots = slots_between(F.min("slot"), F.max("slot"), slot_minutes) + 1
    return (
        slots_df.withColumn("gap", gap_slots)
        .groupBy("item_id")
        .agg(
            F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
            observed_slots.alias("observed_slots"),
            (observed_slots >= min_slots).alias("eligible"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            total_slots.alias("total_slots"),
            (1 - observed_slots / total_slots).alias("filled_share"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        )
    )

"""Maintain each item's latest context window and zero-shot forecast as stop calls arrive in any order.

An item's state is its most recent observed slots, up to the context length. Older slots are safe to
drop: either the retained slots fill the context window, or one of them precedes it and provides the
value to forward-fill. State is stored in the result table rather than in a stateful operator, so
that each batch is pre-aggregated into slots before an item's rows are shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import summarize_values
from timepoint.functions.arrays import repeat_elements, run_lengths, tail
from timepoint.functions.times import slot_number
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import broadcast_if_small
from timepoint.operators.series import (
    MIN_OBSERVED_SLOTS,
    resample_mean,
    series_observations,
)
from timepoint.operators.windows import ZERO_SHOT_CONTEXT
from timepoint.sources.upsert_table import UpsertTable
from timepoint.streaming.runner import (
    for_each_batch,
    read_parquet_stream,
    get_table_path,
)

_STATE_SCHEMA = (
    "item_id string, recent array<struct<slot: timestamp_ntz, records: bigint, minutes: double>>, "
    "last_slot timestamp_ntz, context_length int, q10 double, q50 double, q90 double"
)


def _build_context_window(recent_slots: Column) -> Column:
    """Return the trailing values of the forward-filled series, given its latest observed slots in time order."""
    slot_means = F.zip_with(
        recent_slots["minutes"],
        recent_slots[RECORD_COUNT_COLUMN],
        lambda minutes, count: minutes / count,
    )
    lengths = run_lengths(
        F.transform(recent_slots["slot"], lambda slot: slot_number(slot))
    )
    capped_lengths = F.transform(
        lengths, lambda length: F.least(length, F.lit(ZERO_SHOT_CONTEXT))
    )
    return tail(repeat_elements(slot_means, capped_lengths), ZERO_SHOT_CONTEXT)


def _update_forecast_state(state_df: DataFrame, new_slots_df: DataFrame) -> DataFrame:
    """Merge ``new_slots_df`` into the affected items' previous ``state_df`` and recompute their forecasts."""
    grouped_slots = (
        state_df.select("item_id", F.inline("recent"))
        .unionByName(new_slots_df)
        .groupBy("item_id", "slot")
    )
    merged_df = grouped_slots.agg(
        F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
        F.sum("minutes").alias("minutes"),
    )
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("slot", RECORD_COUNT_COLUMN, "minutes"))
    )
    items_df = merged_df.groupBy("item_id").agg(
        tail(sorted_slots, max(ZERO_SHOT_CONTEXT, MIN_OBSERVED_SLOTS)).alias("recent"),
        F.max("slot").alias("last_slot"),
    )
    contexts_df = items_df.withColumn(
        "context", _build_context_window(F.col("recent"))
    ).withColumn("context_length", F.size("context"))
    return summarize_values(contexts_df, "context").drop("mean")


def stream_forecasts(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Update the quantile forecast of every item that appears in a micro-batch of stop calls."""
    table = UpsertTable(spark, get_table_path(output), _STATE_SCHEMA, ["item_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots_df = resample_mean(batch_df).drop("value").persist()
        try:
            item_ids_df = broadcast_if_small(new_slots_df.select("item_id").distinct())
            # Read the state from before this batch so that replays are idempotent.
            table.upsert(
                _update_forecast_state(
                    table.read(before=batch_id, matching=item_ids_df), new_slots_df
                ),
                batch_id,
            )
        finally:
            new_slots_df.unpersist()

    observations_df = series_observations(
        read_parquet_stream(spark, source, "labelled_stops")
    )
    for_each_batch(
        observations_df.select("item_id", "timetable_time", "lateness_minutes"),
        process_batch,
        output,
        every,
    )
    return table.read().filter(F.size("recent") >= MIN_OBSERVED_SLOTS).drop("recent")

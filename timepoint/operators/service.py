"""Service frequency, headway and occupancy metrics.

Records have an occupancy bucket instead of a passenger count. The ``load_levels_df`` lookup table
maps each ``capacity_bucket`` to a ``load_share``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions import weighted
from timepoint.functions.lateness import LATENESS_COLUMN, clamp, wrap_delay_minutes
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import (
    broadcast_if_small,
    drop_incomplete,
    frequency_table,
    aggregate_with_total,
)

CROWDED_SHARE = 0.85
# Thresholds on the ratio of actual to scheduled headway.
BUNCHED_BELOW = 0.25
STRETCHED_ABOVE = 1.5


def _hour_of(minute_col: str) -> Column:
    return F.floor(F.col(minute_col) / 60).cast("int").alias("timetable_hr")


def _join_load_share(
    df: DataFrame, load_levels_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(broadcast_if_small(load_levels_df), "capacity_bucket", how)


def load_factor(
    records_df: DataFrame, load_levels_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute mean load factor and passengers per group, over records whose bucket has a ``load_share``."""
    return (
        _join_load_share(records_df, load_levels_df, "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias(RECORD_COUNT_COLUMN),
            F.count("load_share").alias("rated"),
            F.avg("load_share").alias("load_factor"),
            F.avg(F.col("load_share") * F.col("total_capacity")).alias(
                "avg_passengers"
            ),
        )
    )


def load_lateness_fit(
    events_df: DataFrame, load_levels_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute the correlation and regression slope of lateness on load, per group and network-wide."""
    counts_df = frequency_table(
        drop_incomplete(events_df, [LATENESS_COLUMN]),
        group_col,
        "capacity_bucket",
        LATENESS_COLUMN,
    )
    cross_product_sum = weighted.scatter("load_share", LATENESS_COLUMN)
    load_sum_squares = weighted.scatter("load_share", "load_share")
    fits_df = aggregate_with_total(
        _join_load_share(counts_df, load_levels_df),
        [group_col],
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.mean("load_share").alias("avg_load"),
        weighted.mean(LATENESS_COLUMN).alias("avg_lateness"),
        F.try_divide(
            cross_product_sum,
            F.sqrt(
                load_sum_squares * weighted.scatter(LATENESS_COLUMN, LATENESS_COLUMN)
            ),
        ).alias("r"),
        F.try_divide(cross_product_sum, load_sum_squares).alias("slope"),
    )
    scope = F.when(F.col("overall"), "network").otherwise(group_col)
    return fits_df.select(scope.alias("scope"), "*").drop("overall")


def service_frequency(scheduled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct scheduled services and compute their mean headway per group and hour.

    Each hour is a bitmask with one bit per minute, which deduplicates services map-side. An hour's
    headways sum to its last service minute minus the last one before that hour, so individual
    headways are never computed.
    """
    hourly_df = (
        drop_incomplete(scheduled_df, group_cols)
        .groupBy(*group_cols, "calendar_date", _hour_of("scheduled_minute"))
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, scheduled_minute % 60)"))).alias(
                "services"
            ),
            F.min("scheduled_minute").alias("first"),
            F.max("scheduled_minute").alias("last"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("calendar_date", "timetable_hr")
    is_same_day = F.lag("calendar_date").over(window) == F.col("calendar_date")
    lagged_df = hourly_df.withColumn(
        "before", F.when(is_same_day, F.lag("last").over(window))
    )
    total_headway_minutes = F.sum(F.col("last") - F.coalesce("before", "first"))
    return lagged_df.groupBy(*group_cols, "timetable_hr").agg(
        F.sum("services").alias("services"),
        F.count("*").cast("int").alias("days"),
        F.avg("services").alias("services_per_hour"),
        F.try_divide(
            total_headway_minutes, F.sum("services") - F.count_if(F.isnull("before"))
        ).alias("avg_gap"),
    )


def headway_regularity(
    timed_df: DataFrame, group_cols: Sequence[str], max_headway_minutes: int = 60
) -> DataFrame:
    """Measure each group's headway adherence between consecutive services at a stop.

    A headway is bunched below 0.25 times its scheduled length and stretched above 1.5 times.
    Only scheduled headways up to ``max_headway_minutes`` are included. Multiple records for a
    service are deduplicated by taking the minimum delay.
    """
    stop_day_cols = [*group_cols, "transit_stop", "calendar_date"]
    services = drop_incomplete(timed_df, stop_day_cols).groupBy(
        *stop_day_cols, "scheduled_minute"
    )
    services = services.agg(F.min(clamp(wrap_delay_minutes("delay"))).alias("delay"))
    window = Window.partitionBy(*stop_day_cols).orderBy("scheduled_minute")
    headways_df = services.withColumns(
        {
            "planned": F.col("scheduled_minute")
            - F.lag("scheduled_minute").over(window),
            "error": F.col("delay") - F.lag("delay").over(window),
        }
    )
    scheduled_headway = F.col("planned")
    actual_headway = F.col("planned") + F.col("error")
    return (
        headways_df.filter(scheduled_headway <= max_headway_minutes)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("gaps"),
            F.avg(scheduled_headway).alias("avg_scheduled_gap"),
            F.avg(F.abs("error")).alias("avg_gap_error"),
            (
                F.count_if(actual_headway < BUNCHED_BELOW * scheduled_headway)
                / F.count("*")
            ).alias("bunched_share"),
            (
                F.count_if(actual_headway > STRETCHED_ABOVE * scheduled_headway)
                / F.count("*")
            ).alias("stretched_share"),
        )
    )


def crowded_hours(
    scheduled_df: DataFrame,
    load_levels_df: DataFrame,
    group_cols: Sequence[str],
    crowding_threshold: float = CROWDED_SHARE,
) -> DataFrame:
    """Return the groups and start hours where over half of the trips reach ``crowding_threshold`` at any stop."""
    load_df = _join_load_share(
        drop_incomplete(scheduled_df, [*group_cols, "vehicletrip"]), load_levels_df
    )
    trips_df = load_df.groupBy(*group_cols, "calendar_date", "vehicletrip").agg(
        F.min("scheduled_minute").alias("start"),
        F.max("total_capacity").alias("capacity"),
        (F.max("load_share") >= crowding_threshold).alias("crowded"),
    )
    hourly_df = trips_df.groupBy(*group_cols, _hour_of("start")).agg(
        F.count("*").alias("trips"),
        F.count_if("crowded").alias("crowded_trips"),
        F.count_distinct("calendar_date").cast("int").alias("days"),
        (F.count("*") / F.count_distinct("calendar_date")).alias("trips_per_day"),
        F.avg("capacity").alias("avg_capacity"),
    )
    return hourly_df.filter(F.col("crowded_trips") * 2 > F.col("trips"))

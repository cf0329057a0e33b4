"""Punctuality metrics by route, suburb, hour and stop-to-stop link.

All window functions here run over pre-aggregated rows, so partition size is bounded by the number of
dates, hours or distinct lateness values rather than by a route's record count.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions import weighted
from timepoint.functions.lateness import (
    CAP_MINUTES,
    EARLY_LIMIT,
    EXTREME_LIMIT,
    LATENESS_COLUMN,
    ON_TIME_LIMIT,
)
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import (
    broadcast_if_small,
    drop_incomplete,
    frequency_table,
)
from timepoint.operators.ranking import with_position
from timepoint.workspace import materialize

MIN_SHIFT_CALLS = 10
# Longer legs shuffle the trip key fewer times, but are mostly null when a trip's records are spread over many files.
_LINKS_PER_LEG = 8


def _lateness_totals(stop_calls: DataFrame, *by: str) -> DataFrame:
    return stop_calls.groupBy(*by).agg(
        F.count("*").alias(RECORD_COUNT_COLUMN), F.sum(LATENESS_COLUMN).alias("minutes")
    )


def punctuality_summary(stop_calls: DataFrame, key: str) -> DataFrame:
    """Compute each group's lateness mean, standard deviation and exact quantiles, and its early, on-time and late shares."""
    lateness = F.col(LATENESS_COLUMN)
    counts = frequency_table(
        drop_incomplete(stop_calls, [LATENESS_COLUMN]), key, LATENESS_COLUMN
    )
    return counts.groupBy(key).agg(
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.mean(lateness).alias("avg_lateness"),
        weighted.weighted_stddev(lateness).alias("sd_lateness"),
        weighted.quantile(lateness, 0.5).alias("q50"),
        weighted.quantile(lateness, 0.9).alias("q90"),
        weighted.share(lateness <= EARLY_LIMIT).alias("early_share"),
        weighted.share((lateness > EARLY_LIMIT) & (lateness <= ON_TIME_LIMIT)).alias(
            "on_time_share"
        ),
        weighted.share(lateness > ON_TIME_LIMIT).alias("late_share"),
    )


def scorecard(stop_calls: DataFrame, key: str) -> DataFrame:
    """Return the :func:`punctuality_summary` with a ``position`` that ranks groups by descending mean lateness."""
    summary_df = punctuality_summary(stop_calls, key)
    ranked_df = with_position(
        summary_df, [F.desc("avg_lateness"), F.asc_nulls_last(key)]
    )
    return ranked_df.select(key, F.col("position").cast("int"), *summary_df.columns[1:])


def best_timetable_shift(
    stop_calls: DataFrame, by: Sequence[str], min_calls: int = MIN_SHIFT_CALLS
) -> DataFrame:
    """Find the timetable shift, in whole minutes, that maximizes each group's on-time share.

    Each lateness value is exploded into the shifts that would make it on time. Ties are broken by the smallest
    absolute shift, then by the earlier time. Stop calls at the cap are excluded because their true lateness
    is unknown. ``enough_evidence`` indicates whether at least ``min_calls`` remain.
    """
    counts = frequency_table(
        stop_calls.filter(F.abs(LATENESS_COLUMN) < CAP_MINUTES), *by, LATENESS_COLUMN
    )
    lateness = F.col(LATENESS_COLUMN)
    shift = F.col("shift")
    candidate_shifts = F.sequence(
        F.ceil(lateness - ON_TIME_LIMIT), F.ceil(lateness - EARLY_LIMIT) - 1
    )
    counts_with_total = counts.withColumn(
        "calls", F.sum(RECORD_COUNT_COLUMN).over(Window.partitionBy(*by))
    )
    grouped_by_shift = counts_with_total.withColumn(
        "shift", F.explode(candidate_shifts)
    ).groupBy(*by, "calls", "shift")
    on_time_shares = grouped_by_shift.agg(
        (weighted.count() / F.col("calls")).alias("share")
    )
    return on_time_shares.groupBy(*by, F.col("calls").alias(RECORD_COUNT_COLUMN)).agg(
        F.max(F.when(shift == 0, F.col("share")).otherwise(0.0)).alias("on_time_share"),
        F.max_by(shift, F.struct("share", -F.abs(shift), -shift))
        .cast("int")
        .alias("shift_minutes"),
        F.max("share").alias("shifted_on_time_share"),
        (F.max("calls") >= min_calls).alias("enough_evidence"),
    )


def lateness_percentiles(
    stop_calls: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank lateness percentiles, with one row per group and ``level_pct``.

    A group has at most 121 distinct values, so a frequency table is both exact and smaller than a quantile sketch.
    """
    group_window = Window.partitionBy(*by)
    cumulative_df = frequency_table(stop_calls, *by, LATENESS_COLUMN).withColumns(
        {
            "through": F.sum(RECORD_COUNT_COLUMN).over(
                group_window.orderBy(LATENESS_COLUMN)
            ),
            RECORD_COUNT_COLUMN: F.sum(RECORD_COUNT_COLUMN).over(group_window),
        }
    )
    exploded_df = cumulative_df.withColumn(
        "level_pct", F.explode(F.lit(list(percentiles)))
    )
    candidates_df = exploded_df.filter(
        F.col("through") * 100 >= F.col("level_pct") * F.col(RECORD_COUNT_COLUMN)
    )
    return candidates_df.groupBy(*by, "level_pct", RECORD_COUNT_COLUMN).agg(
        F.min(LATENESS_COLUMN).alias("lateness")
    )


def extreme_lateness(stop_calls: DataFrame, key: str) -> DataFrame:
    """Compute each location's late and extremely late shares, along with its distinct route and stop counts."""
    lateness = F.col(LATENESS_COLUMN)
    route_stop_counts = (
        drop_incomplete(stop_calls, [LATENESS_COLUMN])
        .groupBy(key, "route", "transit_stop")
        .agg(
            F.count("*").alias(RECORD_COUNT_COLUMN),
            F.count_if(lateness > ON_TIME_LIMIT).alias("late"),
            F.count_if(lateness > EXTREME_LIMIT).alias("extreme"),
        )
    )
    location_stats = materialize(
        route_stop_counts.groupBy(key).agg(
            F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
            F.count_distinct("route").alias("routes"),
            F.count_distinct("transit_stop").alias("stops"),
            (F.sum("late") / F.sum(RECORD_COUNT_COLUMN)).alias("late_share"),
            F.sum("extreme").alias("extreme_records"),
            (F.sum("extreme") / F.sum(RECORD_COUNT_COLUMN)).alias("extreme_share"),
        )
    )
    network_share = location_stats.agg(
        F.sum("extreme_records") / F.sum(RECORD_COUNT_COLUMN)
    ).scalar()
    return location_stats.withColumn(
        "extreme_lift", F.try_divide("extreme_share", network_share)
    )


def persistently_late(
    stop_calls: DataFrame, key: str, date_col: str = "calendar_date"
) -> DataFrame:
    """Return the groups whose mean lateness exceeds the network mean on more than half of their days."""
    daily_totals = materialize(
        _lateness_totals(
            drop_incomplete(stop_calls, [key, date_col, LATENESS_COLUMN]), key, date_col
        )
    )
    network_means = daily_totals.groupBy(date_col).agg(
        (F.sum("minutes") / F.sum(RECORD_COUNT_COLUMN)).alias("network_mean")
    )
    daily_excess = daily_totals.join(
        broadcast_if_small(network_means), date_col
    ).select(
        key,
        date_col,
        (F.col("minutes") / F.col(RECORD_COUNT_COLUMN) - F.col("network_mean")).alias(
            "excess"
        ),
    )
    is_worse = F.col("excess") > 0
    streaks = daily_excess.withColumn(
        "run", F.count_if(~is_worse).over(Window.partitionBy(key).orderBy(date_col))
    )
    streaks = streaks.groupBy(key, "run").agg(
        F.count("*").alias("days"),
        F.count_if(is_worse).alias("worse_days"),
        F.sum("excess").alias("excess"),
    )
    group_stats = streaks.groupBy(key).agg(
        F.sum("days").cast("int").alias("days"),
        F.sum("worse_days").cast("int").alias("worse_days"),
        (F.sum("excess") / F.sum("days")).alias("avg_excess"),
        F.max("worse_days").cast("int").alias("longest_run"),
    )
    return group_stats.filter(F.col("worse_days") * 2 > F.col("days"))


def period_change(stop_calls: DataFrame, periods_df: DataFrame, key: str) -> DataFrame:
    """Compute the change in each group's mean lateness since the previous period in ``periods_df`` with data for it.

    ``t_statistic`` is the change divided by its standard error (Welch, 1947); a magnitude above about 2 is significant.
    """
    counts = frequency_table(
        drop_incomplete(stop_calls, [key, LATENESS_COLUMN]),
        key,
        "dataset",
        LATENESS_COLUMN,
    )
    period_stats = counts.groupBy(key, "dataset").agg(
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.mean(LATENESS_COLUMN).alias("avg_lateness"),
        (weighted.weighted_stddev(LATENESS_COLUMN) / F.sqrt(weighted.count())).alias(
            "error"
        ),
    )
    period_window = Window.partitionBy(key).orderBy("first_date", "dataset")
    lagged_df = period_stats.join(broadcast_if_small(periods_df), "dataset").withColumn(
        "before",
        F.lag(F.struct("dataset", "avg_lateness", "error")).over(period_window),
    )
    change = F.col("avg_lateness") - F.col("before.avg_lateness")
    return lagged_df.filter(F.isnotnull("before")).select(
        key,
        "dataset",
        F.col("before.dataset").alias("previous_dataset"),
        RECORD_COUNT_COLUMN,
        "avg_lateness",
        change.alias("change"),
        F.try_divide(change, F.hypot("error", "before.error")).alias("t_statistic"),
    )


def lateness_by_stop_density(
    timed_calls: DataFrame, cells_per_degree: int = 50
) -> DataFrame:
    """Aggregate lateness by the number of stops per grid cell, a proxy for urban density.

    By default, cells span about two kilometres north to south. They are bucketed by stop count in powers of two,
    with ``min_stops`` as the lower bound. Stop calls with missing coordinates (0 or null) are excluded.
    """
    coordinate_limits = {"latitude": 90, "longitude": 180}
    geolocated_df = drop_incomplete(timed_calls, ["transit_stop"])
    for name, limit in coordinate_limits.items():
        geolocated_df = geolocated_df.filter(
            (F.col(name) != 0) & (F.abs(name) <= limit)
        )
    cell_keys = [
        F.floor(F.col(name) * cells_per_degree).alias(name)
        for name in coordinate_limits
    ]
    aggregates = {
        RECORD_COUNT_COLUMN: F.count("*"),
        "minutes": F.sum(LATENESS_COLUMN),
        "late": F.count_if(F.col(LATENESS_COLUMN) > ON_TIME_LIMIT),
        "extreme": F.count_if(F.col(LATENESS_COLUMN) > EXTREME_LIMIT),
    }
    stop_totals = geolocated_df.groupBy(*cell_keys, "transit_stop").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    cell_totals = stop_totals.groupBy(*coordinate_limits).agg(
        F.count("*").alias("stops"), *(F.sum(name).alias(name) for name in aggregates)
    )
    return cell_totals.groupBy(
        F.expr("shiftleft(1L, length(bin(stops)) - 1)").alias("min_stops")
    ).agg(
        F.count("*").alias("cells"),
        F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
        (F.sum("minutes") / F.sum(RECORD_COUNT_COLUMN)).alias("avg_lateness"),
        (F.sum("late") / F.sum(RECORD_COUNT_COLUMN)).alias("late_share"),
        (F.sum("extreme") / F.sum(RECORD_COUNT_COLUMN)).alias("extreme_share"),
    )


def hour_interaction(stop_calls: DataFrame, key: str) -> DataFrame:
    """Compute mean lateness per group and hour, and the interaction effect left after removing both main effects."""
    valid_df = drop_incomplete(stop_calls, [key, "timetable_time", LATENESS_COLUMN])
    group_hour_totals = _lateness_totals(
        valid_df.withColumn("timetable_hr", F.hour("timetable_time")),
        key,
        "timetable_hr",
    )
    mean = F.sum("minutes") / F.sum(RECORD_COUNT_COLUMN)
    hourly_df = group_hour_totals.groupBy("timetable_hr").agg(mean.alias("mean"))
    mean_by_hour = hourly_df.agg(
        F.map_from_entries(F.collect_list(F.struct("timetable_hr", "mean")))
    ).scalar()
    group_window = Window.partitionBy(key)
    group_mean = F.sum("minutes").over(group_window) / F.sum(RECORD_COUNT_COLUMN).over(
        group_window
    )
    observed_mean = F.col("minutes") / F.col(RECORD_COUNT_COLUMN)
    expected_mean = (
        group_mean
        + mean_by_hour[F.col("timetable_hr")]
        - group_hour_totals.agg(mean).scalar()
    )
    return group_hour_totals.select(
        key,
        "timetable_hr",
        RECORD_COUNT_COLUMN,
        observed_mean.alias("avg_lateness"),
        (observed_mean - expected_mean).alias("interaction"),
        F.row_number()
        .over(group_window.orderBy(observed_mean.desc(), "timetable_hr"))
        .alias("position"),
    )


def delay_growth(timed_calls: DataFrame) -> DataFrame:
    """Compute the increase in lateness, in minutes, between consecutive stops of a trip.

    Records with the same trip and sequence number are deduplicated, keeping the lowest lateness. Trips are split
    into legs of a few links, and a record on a boundary belongs to both legs. A single aggregation per leg, with one
    column per stop, both deduplicates and pairs the records, so row size is bounded however many records a trip has.
    """
    trip_keys = ("vehicletrip", "calendar_date")
    sequence_col = "transit_stop_sequence"
    valid_df = drop_incomplete(timed_calls, [*trip_keys, sequence_col, "transit_stop"])
    offset = F.pmod(F.col(sequence_col).cast("bigint"), _LINKS_PER_LEG)
    leg_positions = F.when(offset == 0, F.lit([0, _LINKS_PER_LEG])).otherwise(
        F.array(offset)
    )
    stop_record = F.struct(LATENESS_COLUMN, "transit_stop")
    leg_position = F.col("place")
    stop_cols = [f"stop_{i}" for i in range(_LINKS_PER_LEG + 1)]
    legs_df = (
        valid_df.withColumn("place", F.explode(leg_positions))
        .groupBy(*trip_keys, F.col(sequence_col) - leg_position)
        .agg(
            *(
                F.min(F.when(leg_position == i, stop_record)).alias(name)
                for i, name in enumerate(stop_cols)
            )
        )
    )
    links_df = legs_df.select(
        F.stack(F.lit(_LINKS_PER_LEG), *chain.from_iterable(pairwise(stop_cols))).alias(
            "start", "end"
        )
    )
    deltas_df = drop_incomplete(links_df, ["start", "end"]).select(
        F.col("start.transit_stop").alias("from_stop"),
        F.col("end.transit_stop").alias("to_stop"),
        (F.col("end")[LATENESS_COLUMN] - F.col("start")[LATENESS_COLUMN]).alias("gain"),
    )
    return deltas_df.groupBy("from_stop", "to_stop").agg(
        F.count("*").alias("passes"),
        F.avg("gain").alias("avg_gain"),
        F.max("gain").alias("max_gain"),
        (F.count_if(F.col("gain") > 0) / F.count("*")).alias("losing_share"),
    )

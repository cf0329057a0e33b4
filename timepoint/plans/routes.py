"""Punctuality, occupancy and service frequency reports by route, suburb and stop-to-stop segment."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.functions.times import peak_flag
from timepoint.operators import profiles, punctuality, service
from timepoint.operators.columns import drop_incomplete
from timepoint.operators.records import clean_records, scheduled_records, timed_records
from timepoint.sources.tables import read_table


def route_punctuality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by mean lateness, including standard deviation and early, on-time and late shares."""
    return punctuality.scorecard(read_table(spark, data_dir, "labelled_stops"), "route")


def approx_route_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness quartiles and tail percentiles per collection period and route from raw records."""
    timed_df = timed_records(read_table(spark, data_dir, "stop_records"))
    return punctuality.lateness_percentiles(
        timed_df, ["dataset", "route"], [5, 25, 50, 75, 95]
    )


def suburb_extreme_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stop events per suburb that are late, and the share over 30 minutes late."""
    return punctuality.extreme_lateness(
        read_table(spark, data_dir, "labelled_stops"), "suburb"
    )


def persistently_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose mean lateness exceeds the network mean on most of their service days."""
    return punctuality.persistently_late(
        read_table(spark, data_dir, "labelled_stops"), "route"
    )


def route_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each route's mean lateness between consecutive collection periods."""
    stop_events_df = read_table(spark, data_dir, "labelled_stops")
    weeks_df = read_table(spark, data_dir, "collection_weeks")
    return punctuality.period_change(stop_events_df, weeks_df, "route")


def lateness_by_stop_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness by stop density, a proxy for how built-up an area is."""
    return punctuality.lateness_by_stop_density(
        timed_records(read_table(spark, data_dir, "stop_records"))
    )


def peak_offpeak_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak (15:00 to 18:00) and off-peak lateness for each route."""
    stop_events_df = drop_incomplete(
        read_table(spark, data_dir, "labelled_stops"),
        ["timetable_time", LATENESS_COLUMN],
    )
    return profiles.compare_lateness(
        stop_events_df,
        ["route"],
        peak_flag("timetable_time"),
        ("peak", "offpeak"),
        "peak_penalty",
    )


def variant_hour_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interaction effect of route variant and hour on lateness, net of both main effects."""
    return punctuality.hour_interaction(
        read_table(spark, data_dir, "labelled_stops"), "route_variant"
    )


def delay_growth_between_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in lateness on each segment between consecutive stops."""
    return punctuality.delay_growth(
        timed_records(read_table(spark, data_dir, "stop_records"))
    )


def lateness_by_stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lateness and its variability by stop sequence number within a trip."""
    return punctuality.punctuality_summary(
        read_table(spark, data_dir, "labelled_stops"), "transit_stop_sequence"
    )


def timetable_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timetable shift that maximises the on-time share for each route variant and stop."""
    group_cols = ["route_variant", "transit_stop"]
    stop_events_df = drop_incomplete(
        read_table(spark, data_dir, "labelled_stops"), group_cols
    )
    return punctuality.best_timetable_shift(stop_events_df, group_cols)


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load factor and passenger count per route and direction."""
    records_df = clean_records(read_table(spark, data_dir, "stop_records"))
    return service.load_factor(
        records_df,
        read_table(spark, data_dir, "occupancy_levels"),
        ["route", "direction"],
    )


def occupancy_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between occupancy and lateness, per route and network-wide."""
    stop_events_df = read_table(spark, data_dir, "labelled_stops")
    return service.load_lateness_fit(
        stop_events_df, read_table(spark, data_dir, "occupancy_levels"), "route"
    )


def service_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled services per hour and mean headway per route, direction and stop."""
    scheduled_df = scheduled_records(read_table(spark, data_dir, "stop_records"))
    return service.service_frequency(
        scheduled_df, ["route", "direction", "transit_stop"]
    )


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of bus bunching and long headways per route and direction."""
    timed_df = timed_records(read_table(spark, data_dir, "stop_records"))
    return service.headway_regularity(timed_df, ["route", "direction"])


def crowded_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes and hours where most trips are crowded, as candidates for more or larger buses."""
    scheduled_df = scheduled_records(read_table(spark, data_dir, "stop_records"))
    return service.crowded_hours(
        scheduled_df,
        read_table(spark, data_dir, "occupancy_levels"),
        ["route", "direction"],
    )

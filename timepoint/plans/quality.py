"""Data quality checks on the source data and on the assumptions made during preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.jobs.ingest import validate
from timepoint.operators import quality
from timepoint.operators.columns import normalize_strings
from timepoint.operators.records import clean_records, timed_records
from timepoint.sources.deliveries import split_lines
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import new_scratch_path

AUDIT_FACTORS = ("dataset", "depot", "route", "bus_configuration", "time_period")
IDENTIFIER_COLUMNS = (
    "route",
    "route_variant",
    "trip_code",
    "vehicletrip",
    "transit_stop",
    "suburb",
    "depot",
    "bus_configuration",
)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column per dataset, to detect schema drift."""
    return quality.infer_types(
        split_lines(read_table(spark, data_dir, "stop_csv_lines")), "dataset"
    )


def validate_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail a validation rule, and count failures per dataset and rule."""
    records_path = table_path(data_dir, "stop_records")
    weeks_path = table_path(data_dir, "collection_weeks")
    return validate(
        spark, records_path, weeks_path, new_scratch_path(spark, "quarantine")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every raw column."""
    return quality.column_profile(read_table(spark, data_dir, "stop_records"))


def missing_actual_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether actual times are missing at random, which is assumed when dropping those records."""
    records_df = normalize_strings(
        read_table(spark, data_dir, "stop_records"), exclude=["actual_time"]
    )
    return quality.missingness_audit(records_df, "actual_time", AUDIT_FACTORS)


def depot_trip_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per depot whether actual times are missing for entire trips or for individual stops."""
    return quality.trip_reporting(
        clean_records(read_table(spark, data_dir, "stop_records")), "depot"
    )


def route_temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's date range and the dates on which the network has records but the route has none."""
    return quality.temporal_coverage(
        clean_records(read_table(spark, data_dir, "stop_records")), "route"
    )


def lateness_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile outliers in uncapped lateness and count the capped records, per dataset and overall."""
    return quality.outlier_profile(
        timed_records(read_table(spark, data_dir, "stop_records")), "delay", "dataset"
    )


def midnight_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by lateness bucket before and after midnight rollover correction."""
    return quality.midnight_correction(
        timed_records(read_table(spark, data_dir, "stop_records"))
    )


def category_cardinality(
    spark: SparkSession, data_dir: str, new_period: str = "new_year"
) -> DataFrame:
    """Return each string column's exact distinct count and the number of values seen only in the new period."""
    return quality.cardinality(
        read_table(spark, data_dir, "labelled_stops"), F.col("dataset") == new_period
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the identifier columns, per dataset and overall."""
    records_df = clean_records(read_table(spark, data_dir, "stop_records"))
    return quality.approximate_cardinality(records_df, "dataset", IDENTIFIER_COLUMNS)

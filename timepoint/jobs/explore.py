"""Exploratory analysis job: writes overview tables and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.functions.times import WeekStart
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators import profiles
from timepoint.operators.columns import drop_incomplete
from timepoint.operators.distributions import histogram, kernel_density
from timepoint.sources.csv_files import write_csv, write_csv_tables
from timepoint.sources.feature_store import FileFormat, read_stop_calls
from timepoint.workspace import materialize, run_concurrently, create_small_df


def _write_overview(calls_df: DataFrame, output: str) -> DataFrame:
    groups_df = materialize(profiles.overview_groups(calls_df))
    overview_df = materialize(profiles.overview_tables(groups_df))
    tables = {
        f"tables/{section}": overview_df.filter(F.col("section") == section).drop(
            "section"
        )
        for section in profiles.OVERVIEW_SECTIONS
    }
    bus_types_df = groups_df.filter(F.col("section") == "bus_type").withColumnRenamed(
        "label", "bus_configuration"
    )
    pivot_df = profiles.pivot_counts(
        bus_types_df, "bus_configuration", "bucket", profiles.BUCKET_COLUMNS
    )
    suburbs_df = groups_df.filter(F.col("section") == "suburb").select(
        F.col("label").alias("suburb"), RECORD_COUNT_COLUMN, "avg_lateness"
    )
    write_csv_tables(
        {**tables, "tables/all_suburbs": suburbs_df, "charts/bus_type_pivot": pivot_df},
        output,
    )
    return overview_df


def _write_lateness_charts(complete_df: DataFrame, charts_dir: str) -> None:
    counts_df = materialize(profiles.weekday_counts(complete_df, by_minute=True))
    run_concurrently(
        complete_df.sparkSession,
        lambda: write_csv(profiles.weekday_profile(counts_df), f"{charts_dir}/weekday"),
        lambda: write_csv(
            profiles.weekday_minute_profile(counts_df), f"{charts_dir}/weekday_minute"
        ),
        lambda: write_csv(
            histogram(counts_df, LATENESS_COLUMN, weight=RECORD_COUNT_COLUMN),
            f"{charts_dir}/histogram",
        ),
        lambda: write_csv(
            kernel_density(counts_df, LATENESS_COLUMN, weight=RECORD_COUNT_COLUMN),
            f"{charts_dir}/density",
        ),
    )


def explore(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "parquet",
    week_start: WeekStart = "sun",
) -> DataFrame:
    """Profile lateness by time, location and bus type, writing ``schema``, ``tables`` and ``charts`` as CSV.

    Returns the overview tables. These, the per-suburb means and the pivot use all rows; the other
    charts use only rows without nulls. The twelve outputs share four scans.
    """
    calls_df = read_stop_calls(spark, source, file_format)
    if file_format == "csv":
        calls_df = materialize(calls_df)
    complete_df = drop_incomplete(calls_df)
    charts_dir = f"{output}/charts"
    overview_df, *_ = run_concurrently(
        spark,
        lambda: _write_overview(calls_df, output),
        lambda: _write_lateness_charts(complete_df, charts_dir),
        lambda: write_csv(
            profiles.describe_variables(complete_df, week_start),
            f"{charts_dir}/summary_statistics",
        ),
        lambda: write_csv(
            profiles.correlate_variables(complete_df, week_start),
            f"{charts_dir}/correlations",
        ),
        lambda: write_csv(
            create_small_df(
                spark, calls_df.dtypes, "name string, type string"
            ).coalesce(1),
            f"{output}/schema",
        ),
    )
    return overview_df.orderBy("section", "position")

"""Jobs that build time series for forecasting and incrementally update slot means between builds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.text import format_run_length_list
from timepoint.functions.times import SLOT_MINUTES
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators import series
from timepoint.operators.columns import union_all
from timepoint.operators.windows import TRAINING_SHARE, split_by_start
from timepoint.sources.csv_files import materialize_csv
from timepoint.sources.feature_store import FileFormat, read_stop_calls
from timepoint.sources.series_files import (
    materialize_series,
    write_series_csv,
    write_series_parquet,
)
from timepoint.sources.upsert_table import UpsertTable, partition_by_day
from timepoint.workspace import run_concurrently

logger = logging.getLogger(__name__)

_CONTRIBUTION_KEY = ["item_id", "slot", "dataset"]
_CONTRIBUTION_SCHEMA = (
    "item_id string, slot timestamp_ntz, dataset string, records bigint, minutes double"
)


def build_series(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "parquet",
    slot_minutes: int = SLOT_MINUTES,
    min_observed_slots: int = series.MIN_OBSERVED_SLOTS,
    training_share: float = TRAINING_SHARE,
) -> DataFrame:
    """Resample stop calls into regular time series, split them by start time, and return them with ``split``.

    Writes ``train`` and ``test`` as Parquet, and ``all`` and the per-split series ``counts`` as CSV.
    """
    observations_df = series.series_observations(
        read_stop_calls(spark, source, file_format)
    )
    runs_df = series.pack_runs(
        series.resample_mean(observations_df, slot_minutes), slot_minutes
    )
    packed_df = split_by_start(
        materialize_series(
            series.filter_packed_min_observations(runs_df, min_observed_slots)
        ),
        training_share,
    )
    expanded_df = series.expand_runs(packed_df).select(*schemas.SERIES.names, "split")

    def write_split(name: str) -> DataFrame:
        written_df = write_series_parquet(
            expanded_df.filter(F.col("split") == name), f"{output}/{name}"
        )
        return written_df.withColumn("split", F.lit(name))

    train_df, test_df, _, counts_df = run_concurrently(
        spark,
        lambda: write_split("train"),
        lambda: write_split("test"),
        lambda: write_series_csv(
            packed_df.withColumn("target", format_run_length_list("values", "runs")),
            f"{output}/all",
        ),
        lambda: materialize_csv(
            packed_df.groupBy("split").agg(F.count("*").alias("series")),
            f"{output}/counts",
        ),
    )
    logger.info("Series built, by split: %s", dict(counts_df.collect()))
    return union_all([train_df, test_df])


def _contributions_table(spark: SparkSession, table: str) -> UpsertTable:
    """Return the table of partial aggregates per dataset and slot. Soft-deleted rows have a record count of 0."""
    return UpsertTable(
        spark, table, _CONTRIBUTION_SCHEMA, _CONTRIBUTION_KEY, partition_by_day("slot")
    )


def read_slots(spark: SparkSession, table: str) -> DataFrame:
    """Return the merged slots with their mean ``value`` and the number of contributing ``datasets``."""
    return (
        _contributions_table(spark, table)
        .read()
        .filter(F.col(RECORD_COUNT_COLUMN) > 0)
        .groupBy("item_id", "slot")
        .agg(
            F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
            (F.sum("minutes") / F.sum(RECORD_COUNT_COLUMN)).alias("value"),
            F.count("*").cast("int").alias("datasets"),
        )
    )


def merge_slots(
    spark: SparkSession,
    source: str,
    table: str,
    dataset: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Merge one dataset, including late-arriving rows, into the stored slot means, and return the table.

    Reloading a dataset replaces its previous contributions, so the table always matches a full
    rebuild. Only changed contributions are upserted.
    """
    dataset_filter = F.col("dataset") == dataset
    observations_df = series.series_observations(
        read_stop_calls(spark, source, file_format).filter(dataset_filter)
    )
    incoming_df = (
        series.resample_mean(observations_df)
        .withColumn("dataset", F.lit(dataset))
        .drop("value")
    )
    contributions = _contributions_table(spark, table)
    totals = F.struct(RECORD_COUNT_COLUMN, "minutes")
    existing_df = (
        contributions.read()
        .filter(dataset_filter)
        .select(*_CONTRIBUTION_KEY, totals.alias("held"))
    )
    joined_df = incoming_df.join(existing_df, _CONTRIBUTION_KEY, "full").fillna(
        0, [RECORD_COUNT_COLUMN, "minutes"]
    )
    contributions.upsert(
        joined_df.filter(~totals.eqNullSafe(F.col("held"))).drop("held")
    )
    return read_slots(spark, table)

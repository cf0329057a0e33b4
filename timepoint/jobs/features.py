"""Jobs that build the feature table, in full or incrementally by period, and export samples of it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.draws import SEED
from timepoint.functions.times import WeekStart
from timepoint.operators.profiles import run_summary
from timepoint.operators.records import prepare_records, select_features
from timepoint.operators.sampling import SAMPLE_SIZES, nested_samples
from timepoint.sources.csv_files import materialize_csv, write_csv, write_csv_tables
from timepoint.sources.deliveries import read_deliveries
from timepoint.sources.feature_store import read_features, overwrite_period
from timepoint.sources.tables import read_with_schema
from timepoint.workspace import release_materialized, materialize, run_concurrently


def export_samples(
    samples_df: DataFrame,
    sizes: Sequence[int],
    output: str,
    num_files: int | None = None,
) -> DataFrame:
    """Materialize the nested samples once, then overwrite one ``sample_SIZE`` CSV directory per size."""
    # Rebalance to avoid small files: sampled rows are spread thinly across all of the table's partitions.
    materialized_df = materialize(samples_df.hint("rebalance"))
    tables = {
        f"sample_{size}": materialized_df.filter(F.col("sample_size") == size).drop(
            "sample_size"
        )
        for size in sizes
    }
    write_csv_tables(tables, output, num_files)
    return materialized_df


def _write_samples(
    features_df: DataFrame,
    sizes: Sequence[int],
    seed: int,
    output: str,
    num_files: int | None,
) -> None:
    if sizes:
        release_materialized(
            export_samples(
                nested_samples(features_df, sizes, seed=seed), sizes, output, num_files
            )
        )


def build_features(
    spark: SparkSession,
    raw: str,
    output: str,
    periods: Mapping[str, str] | None = None,
    sample_sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = SEED,
    wrap_midnight: bool = False,
    week_start: WeekStart = "sun",
    table_files: int | None = None,
    sample_files: int | None = None,
) -> DataFrame:
    """Build the CSV feature table, its samples and a summary from the raw CSV files.

    Writes ``features``, ``sample_SIZE`` and ``summary`` under ``output``. The input is parsed once into a
    Parquet staging table, from which all outputs are written concurrently. Output file counts scale with
    the data size unless specified.
    """
    prepared_df = prepare_records(
        read_deliveries(spark, raw, periods), wrap_midnight, week_start
    )
    features_df = materialize(select_features(prepared_df))
    summary_df, *_ = run_concurrently(
        spark,
        lambda: materialize_csv(run_summary(features_df), f"{output}/summary"),
        lambda: write_csv(features_df, f"{output}/features", table_files),
        lambda: _write_samples(features_df, sample_sizes, seed, output, sample_files),
    )
    release_materialized(features_df)
    return summary_df.orderBy(F.desc("section"), F.desc("records"), "label")


def load_period(
    spark: SparkSession,
    records: str,
    table: str,
    dataset: str,
    wrap_midnight: bool = False,
    week_start: WeekStart = "sun",
) -> DataFrame:
    """Add or overwrite one period in the Parquet feature table, and return a summary of that period."""
    period_filter = F.col("dataset") == dataset
    raw_df = read_with_schema(spark, records, "stop_records").filter(period_filter)
    overwrite_period(prepare_records(raw_df, wrap_midnight, week_start), table, dataset)
    return run_summary(read_features(spark, table).filter(period_filter))

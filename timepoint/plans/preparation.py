"""Plans that ingest raw CSV data, build the feature table, and sample and split the prepared stop calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.lateness import ALL_BUCKETS, LATENESS_COLUMN
from timepoint.jobs.features import build_features, export_samples, load_period
from timepoint.jobs.ingest import ingest
from timepoint.operators import sampling
from timepoint.operators.columns import iter_period_labels
from timepoint.operators.profiles import run_summary
from timepoint.operators.quality import type_drift
from timepoint.operators.records import add_lateness_bucket, prepare_records
from timepoint.regression.features import STORED_INPUT_COLUMNS
from timepoint.sources.csv_files import read_csv_columns, read_csv_inferred, write_csv
from timepoint.sources.feature_store import read_features
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import new_scratch_path


def ingest_stop_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines into a single typed table labelled by period."""
    return ingest(
        spark,
        table_path(data_dir, "stop_csv_lines"),
        new_scratch_path(spark, "records"),
    )


def prepare_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records that have an actual time and add lateness and calendar features."""
    return prepare_records(read_table(spark, data_dir, "stop_records"))


def corrected_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the records with midnight rollover correction and a Saturday-Sunday weekend."""
    return prepare_records(
        read_table(spark, data_dir, "stop_records"),
        wrap_midnight=True,
        week_start="mon",
    )


def stop_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prepared records overall, per lateness bucket and per period, without writing any output."""
    return run_summary(prepare_records(read_table(spark, data_dir, "stop_records")))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and its samples from the CSV lines, and return a summary."""
    return build_features(
        spark,
        table_path(data_dir, "stop_csv_lines"),
        new_scratch_path(spark, "features"),
    )


def reload_feature_period(
    spark: SparkSession, data_dir: str, reloaded: str = "december"
) -> DataFrame:
    """Load every period into a feature table, reload one of them, and summarise the table by period and date."""
    features_path = new_scratch_path(spark, "features")
    for dataset in [
        *iter_period_labels(read_table(spark, data_dir, "stop_records")),
        reloaded,
    ]:
        load_period(spark, table_path(data_dir, "stop_records"), features_path, dataset)
    return (
        read_features(spark, features_path)
        .groupBy("dataset", "calendar_date")
        .agg(
            F.count("*").alias("records"),
            F.count(LATENESS_COLUMN).alias("timed"),
            F.avg(LATENESS_COLUMN).alias("avg_lateness"),
        )
    )


def feature_csv_handoff(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Round-trip the stop calls through CSV losslessly and return the regression input columns."""
    calls_df = read_table(spark, data_dir, "labelled_stops")
    output_dir = new_scratch_path(spark, "handoff")
    write_csv(calls_df, output_dir, files)
    return read_csv_columns(
        spark, output_dir, calls_df.schema, ["row_id", *STORED_INPUT_COLUMNS]
    )


def handoff_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's stored type with the type inferred when the CSV export is read without a schema."""
    calls_df = read_table(spark, data_dir, "labelled_stops")
    output_dir = new_scratch_path(spark, "handoff")
    write_csv(calls_df, output_dir)
    return type_drift(calls_df, read_csv_inferred(spark, output_dir))


def stratified_sample_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nested samples of about 10,000, 50,000 and 100,000 stop calls, and return the rows in each."""
    calls_df = add_lateness_bucket(read_table(spark, data_dir, "labelled_stops"))
    samples_df = sampling.nested_samples(calls_df, sampling.SAMPLE_SIZES, "row_id")
    exported_df = export_samples(
        samples_df, sampling.SAMPLE_SIZES, new_scratch_path(spark, "samples")
    )
    return exported_df.select("sample_size", "row_id", "lateness_bucket")


def stratified_sample_exact(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Draw an exact-size sample, stratified proportionally by lateness bucket."""
    calls_df = add_lateness_bucket(read_table(spark, data_dir, "labelled_stops"))
    sample_df = sampling.stratified_sample(
        calls_df, "lateness_bucket", ALL_BUCKETS, size, "row_id"
    )
    return sample_df.select("lateness_bucket", "draw_no", "row_id")


def train_test_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each stop call to a 30% test set or one of five training folds."""
    calls_df = read_table(spark, data_dir, "labelled_stops")
    return sampling.train_test_split(calls_df, "row_id").select(
        "row_id", "split", "fold"
    )

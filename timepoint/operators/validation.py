"""Data quality rules and failure reports for raw stop records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.bloom import MAX_ITEMS_CONFIG_KEY, bloom_filter, might_contain
from timepoint.functions.times import is_valid_clock
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import broadcast_if_small, frequency_table
from timepoint.workspace import release_materialized, materialize, session_settings

REPEATED = "repeated"

# AQE coalesces partitions by shuffle size; at the default 64 MB, each task would aggregate millions of hashes.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
# Each task emits a full-size partial Bloom filter, so keep the number of tasks low.
_HASHES_PER_FILTER_TASK = 1_000_000


def _row_rules() -> dict[str, Column]:
    """Return the failure condition of each row-level rule. A condition that evaluates to null passes."""
    date = F.col("calendar_date")
    expected_capacity = F.col("seated_capacity").cast("bigint") + F.col(
        "standing_capacity"
    )
    return {
        "no_date": date.isNull(),
        "outside_week": ~date.between(F.col("first_date"), F.col("last_date")),
        "no_actual_time": F.isnull("actual_time"),
        "bad_actual_time": ~is_valid_clock("actual_time"),
        "bad_timetable_time": F.isnull("timetable_time")
        | ~is_valid_clock("timetable_time"),
        "capacity_mismatch": F.col("total_capacity") != expected_capacity,
    }


def _duplicate_bloom_filter(raw_df: DataFrame, row_hash: Column) -> Column:
    """Build a Bloom filter of duplicate row hashes. Its size is bounded regardless of the number of duplicates."""
    spark = raw_df.sparkSession
    with session_settings(spark, _SMALL_PARTITION_CONF):
        duplicate_hashes_df = materialize(
            frequency_table(raw_df, row_hash.alias("hash"))
            .filter(F.col(RECORD_COUNT_COLUMN) > 1)
            .select("hash")
        )
    hash_count = duplicate_hashes_df.count()
    # Spark tunes the filter to the item count, which it would otherwise cap along with the filter size.
    with session_settings(spark, {MAX_ITEMS_CONFIG_KEY: str(max(hash_count, 1))}):
        coalesced_df = duplicate_hashes_df.coalesce(
            hash_count // _HASHES_PER_FILTER_TASK + 1
        )
        bloom_df = materialize(
            coalesced_df.agg(bloom_filter(F.col("hash"), hash_count).alias("bloom"))
        )
    release_materialized(duplicate_hashes_df)
    return bloom_df.scalar()


def _count_distinct_records(raw_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``records``. Only potential duplicates are shuffled in full.

    A row whose hash occurs once is unique. All other rows are compared on every column, so the counts are exact.
    """
    row_hash = F.xxhash64(*raw_df.columns)
    is_possible_duplicate = might_contain(
        _duplicate_bloom_filter(raw_df, row_hash), row_hash
    )
    unique_df = raw_df.filter(~is_possible_duplicate).withColumn(
        RECORD_COUNT_COLUMN, F.lit(1)
    )
    return frequency_table(
        raw_df.filter(is_possible_duplicate), *raw_df.columns
    ).unionByName(unique_df)


def failing_records(raw_df: DataFrame, weeks_df: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their ``broken_rules`` and number of ``copies``.

    Identical rows are aggregated map-side and never re-expanded: a record yields one row for its first
    occurrence, if that fails a rule, and one row for all of its duplicates. ``raw_df`` is scanned more than once.
    """
    failed_rules = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in _row_rules().items())
    )
    distinct_df = _count_distinct_records(raw_df).join(
        broadcast_if_small(weeks_df), "dataset", "left"
    )
    checked_df = distinct_df.withColumn("_broken", failed_rules)
    first_occurrence = F.struct(
        F.col("_broken").alias("rules"), F.lit(1).cast("bigint").alias("copies")
    )
    duplicates = F.struct(
        F.concat_ws(",", F.nullif(F.col("_broken"), F.lit("")), F.lit(REPEATED)).alias(
            "rules"
        ),
        (F.col(RECORD_COUNT_COLUMN) - 1).alias("copies"),
    )
    results_df = checked_df.select(
        *raw_df.columns, F.inline(F.array(first_occurrence, duplicates))
    )
    invalid_df = results_df.filter((F.col("rules") != "") & (F.col("copies") > 0))
    return invalid_df.select(
        *raw_df.columns, F.split("rules", ",").alias("broken_rules"), "copies"
    )


def rule_summary(raw_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count records and failures per dataset and rule, including rules with no failures."""
    rules_df = frequency_table(raw_df, "dataset").withColumn(
        "rule", F.explode(F.lit([*_row_rules(), REPEATED]))
    )
    failures_df = invalid_df.select(
        "dataset", F.explode("broken_rules").alias("rule"), "copies"
    )
    failure_counts_df = failures_df.groupBy("dataset", "rule").agg(
        F.sum("copies").alias("failed")
    )
    return rules_df.join(failure_counts_df, ["dataset", "rule"], "left").fillna(
        0, "failed"
    )

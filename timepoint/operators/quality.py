"""Data profiling and quality checks for incoming data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from timepoint.functions import weighted
from timepoint.functions.common import first_match
from timepoint.functions.lateness import (
    CAP_MINUTES,
    bucketize,
    clamp,
    wrap_delay_minutes,
)
from timepoint.functions.text import INTEGER_PATTERN, is_full_match
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import (
    columns_of_type,
    drop_incomplete,
    frequency_table,
    aggregate_with_total,
)
from timepoint.workspace import materialize, create_small_df

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Candidate column types, narrowest first, each mapped to the cell types it can hold.
_COLUMN_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}


def _pad_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a row of nulls per ``column_name``, so that every column is reported even for an empty table."""
    placeholder_df = create_small_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return df.unionByName(placeholder_df.coalesce(1), allowMissingColumns=True)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the ordinal position, data type and non-null count of every column."""
    counts = df.agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        F.array(*map(F.count, df.columns)).alias("non_null"),
    )
    column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return counts.select(
        RECORD_COUNT_COLUMN, F.posexplode("non_null").alias("index", "non_null")
    ).select(
        column_names[F.col("index")].alias("column_name"),
        (F.col("index") + 1).alias("position"),
        data_types[F.col("index")].alias("data_type"),
        RECORD_COUNT_COLUMN,
        "non_null",
        (1 - F.try_divide("non_null", RECORD_COUNT_COLUMN)).alias("null_share"),
    )


def type_drift(stored_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    """Compare each column's stored type with its type in a copy read with schema inference, and count lost values.

    A value is lost if casting the copy back to the stored type does not restore it, as when ``007`` becomes 7.
    """
    stored_types = dict(stored_df.dtypes)
    inferred_types = dict(inferred_df.dtypes)

    def unpivot_values(df: DataFrame, is_stored: bool) -> DataFrame:
        string_cols = (
            F.col(name).cast("string").try_cast(dtype).cast("string").alias(name)
            for name, dtype in stored_types.items()
        )
        return df.select(*string_cols, F.lit(is_stored).alias("_stored")).unpivot(
            "_stored", None, "column_name", "value"
        )

    value_counts = (
        unpivot_values(stored_df, True)
        .union(unpivot_values(inferred_df, False))
        .dropna()
        .groupBy("column_name", "value")
    )
    value_counts = value_counts.agg(
        F.count_if("_stored").alias("before"),
        F.count_if(~F.col("_stored")).alias("after"),
    )
    grouped_by_column = (
        _pad_missing_columns(value_counts, stored_df.columns)
        .fillna(0)
        .groupBy("column_name")
    )
    column_index = (
        F.array_position(F.lit(stored_df.columns), F.col("column_name")).cast("int") - 1
    )
    return grouped_by_column.agg(
        F.lit(list(stored_types.values()))[column_index].alias("stored_type"),
        F.lit([inferred_types[name] for name in stored_types])[column_index].alias(
            "inferred_type"
        ),
        F.sum("before").alias("non_null"),
        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("lost"),
    )


def cardinality(df: DataFrame, is_new: Column | bool = False) -> DataFrame:
    """Count each string column's distinct values exactly, and how many occur only in rows where ``is_new`` is true."""
    string_cols = columns_of_type(df, StringType)
    unpivoted_df = df.select(*string_cols, F.lit(is_new).alias("_new")).unpivot(
        "_new", string_cols, "column_name", "level"
    )
    level_counts = unpivoted_df.groupBy("column_name", "level").agg(
        F.count("*").alias(RECORD_COUNT_COLUMN), F.bool_and("_new").alias("only_new")
    )
    null_count = weighted.count(F.isnull("level"))
    return (
        _pad_missing_columns(level_counts, string_cols)
        .groupBy("column_name")
        .agg(
            F.count("level").alias("levels"),
            F.count_if(F.isnotnull("level") & F.col("only_new")).alias("new_levels"),
            null_count.alias("nulls"),
            (null_count == 0).alias("all_text"),
        )
    )


def approximate_cardinality(
    df: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per non-null group, plus an overall row with a null group key.

    Only fixed-size HyperLogLog sketches are shuffled; the overall row is their union.
    """

    def sketch_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(name, _SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            sketch.alias("sketch"),
        )

    # Hash the values first, because sketches ignore empty strings.
    hashed_df = df.select(
        by,
        *(F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in columns),
    )
    group_sketches = hashed_df.groupBy(by).agg(
        F.inline(F.array(*map(sketch_column, columns)))
    )
    rollup_sketches = group_sketches.withColumn(
        by, F.explode(F.array_distinct(F.array(by, F.lit(None))))
    )
    return (
        _pad_missing_columns(rollup_sketches, columns)
        .groupBy(by, "column_name")
        .agg(
            F.coalesce(F.sum("non_null"), F.lit(0)).alias("non_null"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("levels"),
        )
    )


def _infer_cell_type(cell: Column) -> Column:
    integer_type = first_match(
        [(cell.try_cast(dtype).isNotNull(), dtype) for dtype in ("int", "bigint")],
        "double",
    )
    cases = [
        (cell.isNull(), None),
        # Fast path: for most strings, the first character rules out numbers and dates without a regex.
        (cell >= ":", "string"),
        (is_full_match(cell, INTEGER_PATTERN), integer_type),
        (
            is_full_match(
                cell, rf"{INTEGER_PATTERN}(?:\.\d+)?(?:[eE]{INTEGER_PATTERN})?"
            ),
            "double",
        ),
        (
            is_full_match(cell, r"\d{4}-\d\d-\d\d") & cell.try_cast("date").isNotNull(),
            "date",
        ),
    ]
    return first_match(cases, otherwise="string")


def infer_types(raw_df: DataFrame, by: str) -> DataFrame:
    """Infer, per group, the narrowest type that fits every non-null cell of each column other than ``by``.

    ``leading_zeros`` counts zero-padded numbers like ``007``, which would lose their padding in a numeric type.
    """
    row_values = F.array(*(name for name in raw_df.columns if name != by))
    cell, cell_type = F.col("cell"), F.col("type")
    typed_df = raw_df.select(
        by, F.posexplode(row_values).alias("index", "cell")
    ).withColumn("type", _infer_cell_type(cell))
    is_number = cell_type.isin(_COLUMN_TYPES["double"])
    is_zero_padded = (is_number & cell.rlike(r"\A[+-]?0\d")).alias("padded")
    counts = frequency_table(
        typed_df, by, (F.col("index") + 1).alias("position"), cell_type, is_zero_padded
    )
    type_cases = [
        (F.bool_and(cell_type.isin(compatible_types)), dtype)
        for dtype, compatible_types in _COLUMN_TYPES.items()
    ]
    return counts.groupBy(by, "position").agg(
        weighted.count(cell_type.isNotNull()).alias("filled"),
        weighted.count(is_number).alias("numbers"),
        weighted.count(F.col("padded")).alias("leading_zeros"),
        first_match(type_cases, otherwise="string").alias("inferred_type"),
    )


def missingness_audit(df: DataFrame, column: str, factors: Sequence[str]) -> DataFrame:
    """Compare the null rate of ``column`` at each level of each string factor with the overall null rate.

    A large ``z_score`` indicates that values are not missing at random, so dropping those rows would bias
    downstream results.
    """
    flagged_df = df.select(*factors, F.isnull(column).alias("_missing"))
    level_counts = flagged_df.unpivot(
        "_missing", list(factors), "factor", "level"
    ).groupBy("factor", "level")
    level_counts = materialize(
        level_counts.agg(
            F.count("*").alias(RECORD_COUNT_COLUMN),
            F.count_if("_missing").alias("missing"),
        )
    )
    # Every factor covers all rows, so pooling all levels gives the table's overall null rate.
    overall_null_rate = (
        level_counts.agg(
            F.try_divide(F.sum("missing"), F.sum(RECORD_COUNT_COLUMN))
        ).first()[0]
        or 0.0
    )
    null_rate = F.col("missing") / F.col(RECORD_COUNT_COLUMN)
    std_error = F.sqrt(
        overall_null_rate * (1 - overall_null_rate) / F.col(RECORD_COUNT_COLUMN)
    )
    return level_counts.withColumns(
        {
            "missing_share": null_rate,
            "z_score": F.try_divide(null_rate - overall_null_rate, std_error),
        }
    )


def trip_reporting(df: DataFrame, key: str) -> DataFrame:
    """Count each group's trips by whether all, some or none of their records have an actual time.

    ``silent_share`` is the fraction of missing times that come from trips with no actual times at all.
    A high value points to vehicle faults or cancellations rather than problems at individual stops.
    """
    trip_keys = ["calendar_date", "vehicletrip"]
    trip_counts = (
        drop_incomplete(df, trip_keys)
        .groupBy(key, *trip_keys)
        .agg(
            F.count("actual_time").alias("reported"),
            F.count_if(F.isnull("actual_time")).alias("missing"),
        )
    )
    is_complete = F.col("missing") == 0
    is_unreported = F.col("reported") == 0
    return trip_counts.groupBy(key).agg(
        F.count_if(is_complete).alias("complete_trips"),
        F.count_if(~is_complete & ~is_unreported).alias("patchy_trips"),
        F.count_if(is_unreported).alias("silent_trips"),
        F.sum("missing").alias("missing"),
        F.try_divide(
            F.sum(F.when(is_unreported, F.col("missing")).otherwise(0)),
            F.sum("missing"),
        ).alias("silent_share"),
    )


def temporal_coverage(
    df: DataFrame, key: str, date_col: str = "calendar_date"
) -> DataFrame:
    """Return each key's date range, its coverage of all dates in the table, and its missing dates.

    The collected date arrays grow with the number of distinct dates, not with the row count.
    """
    distinct_dates = drop_incomplete(df.select(key, date_col), [date_col]).distinct()
    dates_by_key = materialize(
        distinct_dates.groupBy(key).agg(F.collect_list(date_col).alias("dates"))
    )
    all_dates = (
        dates_by_key.select(F.explode("dates").alias(date_col))
        .agg(F.sort_array(F.collect_set(date_col)))
        .scalar()
    )
    return dates_by_key.withColumn("all_dates", all_dates).select(
        key,
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
        F.size("dates").alias("days"),
        (F.size("dates") / F.size("all_dates")).alias("coverage"),
        F.array_except("all_dates", "dates").alias("missing_dates"),
    )


def outlier_profile(
    df: DataFrame,
    column: str,
    by: str,
    lower_bound: float = -CAP_MINUTES,
    upper_bound: float = CAP_MINUTES,
) -> DataFrame:
    """Compute z-scores of the uncapped min and max, and the effect of capping, per group and overall."""
    value = F.col(column)
    mean = weighted.mean(value)
    stddev = weighted.weighted_stddev(value)
    return aggregate_with_total(
        frequency_table(df, by, column),
        [by],
        weighted.count(value.isNotNull()).alias(RECORD_COUNT_COLUMN),
        F.min(value).alias("min_lateness"),
        F.max(value).alias("max_lateness"),
        mean.alias("avg_lateness"),
        stddev.alias("sd_lateness"),
        F.try_divide(F.min(value) - mean, stddev).alias("min_z"),
        F.try_divide(F.max(value) - mean, stddev).alias("max_z"),
        weighted.count(value < lower_bound).alias("below_cap"),
        weighted.count(value > upper_bound).alias("above_cap"),
        weighted.mean(clamp(value, lower_bound, upper_bound)).alias("avg_capped"),
    ).drop("overall")


def midnight_correction(timed_calls: DataFrame) -> DataFrame:
    """Count records by ``delay`` bucket before and after correcting for midnight wraparound."""
    delay_counts = frequency_table(timed_calls, "delay").withColumns(
        {"plain": clamp("delay"), "corrected": clamp(wrap_delay_minutes("delay"))}
    )
    bucket_cols = bucketize("plain").alias("plain_bucket"), bucketize(
        "corrected"
    ).alias("corrected_bucket")
    return delay_counts.groupBy(*bucket_cols).agg(
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.mean("plain").alias("avg_plain"),
        weighted.mean("corrected").alias("avg_corrected"),
    )

"""Summary statistics, histograms, densities and bootstrap intervals."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from timepoint import schemas
from timepoint.functions import weighted
from timepoint.functions.common import nested_literal
from timepoint.functions.draws import SEED
from timepoint.functions.times import wall_clock_epoch_seconds
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import columns_of_type, drop_incomplete
from timepoint.operators.quantiles import grouped_quantiles
from timepoint.workspace import materialize, create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
NEGLIGIBLE_DENSITY = 1e-12


def _weight(weight: str | None) -> Column:
    return (F.lit(1).cast("bigint") if weight is None else F.col(weight)).alias(
        RECORD_COUNT_COLUMN
    )


def _value_counts(
    df: DataFrame, by: Sequence[str], column: str, weight: str | None
) -> DataFrame:
    valid_df = drop_incomplete(df.select(*by, column, _weight(weight)), [column])
    return valid_df.groupBy(*by, column).agg(
        weighted.count().alias(RECORD_COUNT_COLUMN)
    )


def describe(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Nulls and NaNs are ignored. Dates and timestamps are summarized as wall-clock epoch seconds, with a null
    standard deviation. ``weight`` names a frequency weight column: the number of observations each row represents.
    """
    time_cols = columns_of_type(df, (DateType, TimestampNTZType, TimestampType))
    value_cols = [
        (wall_clock_epoch_seconds(c) if c in time_cols else F.col(c))
        .cast("double")
        .alias(c)
        for c in columns
    ]
    long_df = df.select(*value_cols, _weight(weight)).unpivot(
        RECORD_COUNT_COLUMN, list(columns), "variable", "value"
    )
    counts = materialize(
        _value_counts(long_df, ["variable"], "value", RECORD_COUNT_COLUMN)
    )
    profile = (
        counts.groupBy("variable").agg(F.count("*"), weighted.mean("value")).collect()
    )
    means = nested_literal(
        {name: mean for name, _, mean in profile}, "map<string, double>"
    )
    summary = grouped_quantiles(
        counts.withColumn("centred", F.col("value") - means[F.col("variable")]),
        ["variable"],
        "value",
        QUARTILES,
        weighted.count().alias(RECORD_COUNT_COLUMN),
        weighted.weighted_stddev("centred").alias("sd"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        largest_group=max(
            (distinct_count for _, distinct_count, _ in profile), default=0
        ),
    )
    zero_counts = [
        (name, 0) for name in set(columns) - {name for name, _, _ in profile}
    ]
    zero_counts_df = create_small_df(
        df.sparkSession, zero_counts, "variable string, records bigint"
    )
    return summary.unionByName(zero_counts_df, allowMissingColumns=True).select(
        "variable",
        RECORD_COUNT_COLUMN,
        means[F.col("variable")].alias("mean"),
        F.when(~F.col("variable").isin(time_cols), F.col("sd")).alias("sd"),
        "minimum",
        *QUARTILES,
        "maximum",
    )


def histogram(
    df: DataFrame, column: str, bins: int = 40, weight: str | None = None
) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, in two passes over ``df``.

    The last bin includes its upper edge, and the range of a constant column is widened by 0.5 on each side.
    ``density`` normalizes the counts to unit area. Empty input returns no rows.
    """
    values = drop_incomplete(df.select(column, _weight(weight)), [column])
    low, high, total = values.agg(
        F.min(column), F.max(column), weighted.count()
    ).first()
    if total == 0:
        schema = "bin int, bin_low double, bin_high double, records bigint, total bigint, density double"
        return create_small_df(df.sparkSession, [], schema)
    low, high = (low - 0.5, high + 0.5) if low == high else (float(low), float(high))

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * (high - low) / bins)

    # Multiply before dividing to keep the result exact for integers, which often fall on a bin edge.
    bin_index = F.least(
        F.floor((F.col(column) - low) * bins / (high - low)), F.lit(bins - 1)
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).withColumn(
        RECORD_COUNT_COLUMN, F.lit(0)
    )
    counts = values.select(bin_index.alias("id"), RECORD_COUNT_COLUMN).unionByName(
        all_bins
    )
    return (
        counts.groupBy("id")
        .agg(weighted.count().alias(RECORD_COUNT_COLUMN))
        .select(
            (F.col("id") + 1).cast("int").alias("bin"),
            bin_edge(F.col("id")).alias("bin_low"),
            bin_edge(F.col("id") + 1).alias("bin_high"),
            RECORD_COUNT_COLUMN,
            F.lit(total).cast("bigint").alias("total"),
            (F.col(RECORD_COUNT_COLUMN) / (total * (high - low) / bins)).alias(
                "density"
            ),
        )
    )


def kernel_density(
    df: DataFrame,
    column: str,
    num_points: int = 200,
    bins: int = 40,
    weight: str | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid over the value range, using Scott's rule.

    ``scaled_count`` rescales the curve to overlay a histogram with ``bins`` bins. The kernel is evaluated once
    per distinct value, not per row. The result is empty if there are fewer than two distinct values.
    """
    counts = materialize(_value_counts(df, [], column, weight))
    low, high, total, stddev = counts.agg(
        F.min(column), F.max(column), weighted.count(), weighted.weighted_stddev(column)
    ).first()
    if low == high:
        return create_small_df(
            df.sparkSession,
            [],
            "point int, x double, density double, scaled_count double",
        )
    bandwidth = stddev * total**-0.2
    grid = counts.withColumn(
        "point", F.explode(F.sequence(F.lit(1), F.lit(num_points)))
    )
    grid = grid.withColumn(
        "x", low + (F.col("point") - 1) * float(high - low) / (num_points - 1)
    )
    z = (F.col("x") - F.col(column)) / bandwidth
    kernel = F.exp(-0.5 * z * z) / (bandwidth * math.sqrt(2 * math.pi))
    density = weighted.total(kernel) / total
    curve = grid.groupBy("point", "x").agg(
        F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
    )
    return curve.withColumn(
        "scaled_count", F.col("density") * (total * (high - low) / bins)
    )


def bootstrap_mean_interval(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``mean`` and percentile bootstrap confidence interval for a low-cardinality column.

    Sampling n rows with replacement is equivalent to drawing multinomial counts of the distinct
    values, so each task needs only a group's frequency table and the cost is independent of n.
    """

    def bootstrap_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(column)
        key = group.select(by).slice(0, 1)
        values = group[column].to_numpy()
        counts = group[RECORD_COUNT_COLUMN].to_numpy()
        size = int(counts.sum())
        rng = np.random.default_rng([seed, zlib.crc32(repr(key.to_pylist()).encode())])
        means = rng.multinomial(size, counts / size, resamples) @ values / size
        low, high = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
        result = {
            RECORD_COUNT_COLUMN: [size],
            "mean": [counts @ values / size],
            "ci_low": [low],
            "ci_high": [high],
        }
        return pa.table({**dict(zip(by, key.columns)), **result})

    stats_schema = schemas.build_schema(
        records=schemas.LONG,
        mean=schemas.DOUBLE,
        ci_low=schemas.DOUBLE,
        ci_high=schemas.DOUBLE,
    )
    schema = StructType([*df.select(*by).schema.toNullable(), *stats_schema])
    return (
        _value_counts(df, by, column, weight)
        .groupBy(*by)
        .applyInArrow(bootstrap_group, schema)
    )

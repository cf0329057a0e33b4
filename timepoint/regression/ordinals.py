"""Ordinal encoding: map each value to its zero-based rank among the training values, or -1 if unseen.

Stop sequences normally have a few hundred distinct values, which are inlined in the query plan as a
literal. Higher-cardinality columns are ranked on the cluster and encoded with a join.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.common import nested_literal
from timepoint.operators.joins import salted_join
from timepoint.operators.ranking import with_position
from timepoint.workspace import materialize

# Maximum number of distinct (fold, value) pairs for which rankings are held in memory.
MAX_LISTED_VALUES = 8192

_STORED_RANKS_SCHEMA = "_value bigint, _rank bigint"


@dataclass(frozen=True)
class InMemoryRanking:
    """Ranking for a low-cardinality column, holding the training values in ascending order."""

    values: tuple[int, ...]

    def code(self, column: str) -> Column:
        """Return an expression for the column's ordinal code."""
        return (
            F.array_position(
                nested_literal(self.values, "array<bigint>"), F.col(column)
            )
            - 1.0
        )

    def save(self, path: str) -> Sequence[int]:
        """Return the values for the model metadata, without writing any files."""
        return self.values


@dataclass(frozen=True, eq=False)
class MaterializedRanking:
    """Ranking of any cardinality, backed by a DataFrame of training values and their one-based ranks."""

    ranks: DataFrame

    def codes(self, name: str) -> DataFrame:
        """Return each ``_value`` with its ordinal code in the column ``name``."""
        return self.ranks.select("_value", (F.col("_rank") - 1.0).alias(name))

    def save(self, path: str) -> None:
        """Write the ranks as Parquet."""
        self.ranks.write.parquet(path, mode="overwrite")


Ranking = InMemoryRanking | MaterializedRanking


def with_ordinal_codes(
    df: DataFrame, column: str, output_names: Mapping[Ranking, str]
) -> DataFrame:
    """Add one ordinal code column per ranking, named according to ``output_names``.

    Materialized rankings are joined to each other first, so that ``df`` is shuffled only once.
    """
    materialized = {
        name: ranking.codes(name)
        for ranking, name in output_names.items()
        if isinstance(ranking, MaterializedRanking)
    }
    if materialized:
        codes_df = reduce(
            lambda left, right: left.join(right, "_value", "full"),
            materialized.values(),
        )
        df = df.withColumn("_value", F.col(column).cast("bigint"))
        df = salted_join(df, codes_df, "_value", F.spark_partition_id(), "left")
        df = df.drop("_value").fillna(-1.0, list(materialized))
    return df.withColumns(
        {
            name: ranking.code(column)
            for ranking, name in output_names.items()
            if name not in materialized
        }
    )


def fit_rankings(
    df: DataFrame, column: str, training_sets: Collection[frozenset[int]]
) -> dict[frozenset[int], Ranking]:
    """Fit one ranking per training set (a set of folds), sharing the scan of the data across all of them."""
    distinct_df = df.select(
        "fold", F.col(column).cast("bigint").alias("_value")
    ).distinct()
    collected_rows = distinct_df.limit(MAX_LISTED_VALUES + 1).collect()
    if len(collected_rows) <= MAX_LISTED_VALUES:
        return {
            folds: InMemoryRanking(
                tuple(
                    sorted({value for fold, value in collected_rows if fold in folds})
                )
            )
            for folds in training_sets
        }
    distinct_df = materialize(distinct_df)
    values = {
        folds: distinct_df.filter(F.col("fold").isin(*folds))
        .select("_value")
        .distinct()
        for folds in training_sets
    }
    return {
        folds: MaterializedRanking(with_position(values_df, ["_value"], "_rank"))
        for folds, values_df in values.items()
    }


def load_ranking(
    spark: SparkSession, path: str, values: Sequence[int] | None
) -> Ranking:
    """Load a ranking from the path passed to its ``save`` method and the value that method returned."""
    if values is None:
        return MaterializedRanking(
            spark.read.schema(_STORED_RANKS_SCHEMA).parquet(path)
        )
    return InMemoryRanking(tuple(values))

"""Per-level lookup tables for encoders and models, kept as DataFrames because they grow with the transit network."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.operators.joins import salted_join
from timepoint.regression.features import FeatureSpec, get_input_index, get_term_prefix

BROADCAST_BYTES = 64 << 20
# Per-row memory overhead in a hash table, excluding the term itself.
ROW_OVERHEAD_BYTES = 64


def estimate_broadcast_bytes() -> Column:
    """Return an aggregate expression that estimates the broadcast size of rows with a ``term`` column."""
    return F.sum(F.octet_length("term") + ROW_OVERHEAD_BYTES)


@dataclass(frozen=True)
class LevelTable:
    """Lookup table with one row per one-hot ``term``, plus the estimated size in bytes of each column's levels."""

    rows: DataFrame
    sizes: Sequence[int]

    @classmethod
    def measured(cls, df: DataFrame, spec: FeatureSpec) -> "LevelTable":
        """Build a table from stored rows, computing the broadcast size of each column's levels."""
        sizes = dict(
            df.groupBy(get_input_index("term"))
            .agg(estimate_broadcast_bytes())
            .collect()
        )
        return cls(
            df, [sizes.get(input_index, 0) for input_index in range(len(spec.onehot))]
        )

    @property
    def is_small(self) -> bool:
        """Whether the whole table fits in a single task."""
        return sum(self.sizes) <= BROADCAST_BYTES

    def look_up(
        self, df: DataFrame, spec: FeatureSpec, value: str
    ) -> tuple[DataFrame, list[Column]]:
        """Left-join ``value`` for each one-hot column. Levels missing from the table yield null.

        A column's levels are broadcast if they fit within the size threshold. Otherwise a salted
        shuffle join spreads the rows of skewed levels across tasks.
        """
        joined_df, value_columns = df, []
        for input_index, (term, size) in enumerate(zip(spec.level_terms(), self.sizes)):
            join_key = f"_term_{input_index}"
            value_alias = f"_{value}_{input_index}"
            levels_df = self.rows.filter(
                F.col("term").startswith(get_term_prefix(input_index))
            )
            levels_df = levels_df.select(
                F.col("term").alias(join_key), F.col(value).alias(value_alias)
            )
            if size <= BROADCAST_BYTES:
                joined_df = joined_df.join(
                    F.broadcast(levels_df), term == F.col(join_key), "left"
                )
            else:
                # Salt by source partition ID, which doesn't depend on any other column.
                facts_df = joined_df.withColumn(join_key, term)
                keys_df = df.select(term.alias(join_key))
                joined_df = salted_join(
                    facts_df,
                    levels_df,
                    join_key,
                    F.spark_partition_id(),
                    "left",
                    keys_df,
                )
            value_columns.append(F.col(value_alias))
        return joined_df, value_columns

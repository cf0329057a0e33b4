"""Cross-product sums of numeric columns: the sufficient statistics for correlation and linear regression."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column


def pick_origin(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the values of an arbitrary row to use as the origin, or zeros if ``df`` is empty.

    Shifting by an actual row keeps the sums numerically stable when a column's mean is much larger
    than its spread, and makes them exactly 0 for a constant column.
    """
    row = df.select(*columns).first()
    return np.zeros(len(columns)) if row is None else np.array(row, dtype=float)


def shift_to_origin(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray
) -> DataFrame:
    """Subtract the origin from each column, converting it to double."""
    return df.withColumns(
        {name: F.col(name) - value for name, value in zip(columns, origin.tolist())}
    )


@dataclass(frozen=True)
class Moments:
    """Cross-product sums of an intercept, regular columns and coarse columns, plus each regular column's min and max."""

    products: np.ndarray
    """Symmetric matrix; row 0 holds the row count and the column sums."""
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_no_rows(cls, num_columns: int, num_coarse: int) -> "Moments":
        """Return the moments of an empty dataset, the identity element for addition."""
        return cls(
            np.zeros((1 + num_columns + num_coarse,) * 2),
            np.full(num_columns, np.inf),
            np.full(num_columns, -np.inf),
        )

    def __add__(self, other: "Moments") -> "Moments":
        lows = np.minimum(self.lows, other.lows)
        highs = np.maximum(self.highs, other.highs)
        return Moments(self.products + other.products, lows, highs)


def _product_sums(columns: Sequence[str]) -> Column:
    """Aggregate the upper triangle of the cross-product matrix, including the intercept, in row-major order."""
    terms = ["1D", *(f"`{name}`" for name in columns)]
    sum_exprs = [
        f"sum({left} * {right})" for i, left in enumerate(terms) for right in terms[i:]
    ]
    return F.expr(f"array({', '.join(sum_exprs)})")


def _moment_cells(
    df: DataFrame, key: Column, columns: Sequence[str], coarse_columns: Sequence[str]
) -> DataFrame:
    """Return the min, max and sum per key, ``block`` and ``index``.

    Block 0 holds the minima, maxima and cross products of ``columns``. Each coarse column adds a block with its
    own cross products. It is constant within a group, so these are multiples of the group's column sums.
    """
    base_stats = F.concat(
        F.array(*map(F.min, columns), *map(F.max, columns)), _product_sums(columns)
    )
    grouped_df = df.groupBy(key.alias("_key"), *coarse_columns).agg(
        base_stats.alias("_own")
    )
    count_index = 2 * len(columns)
    coarse_sums = F.array(
        *(F.col("_own")[count_index] * F.col(name) for name in coarse_columns)
    )
    grouped_df = grouped_df.withColumn(
        "_sums",
        F.concat(F.slice("_own", count_index + 1, len(columns) + 1), coarse_sums),
    )
    blocks_df = grouped_df.select(
        "_key",
        "_own",
        "_sums",
        F.posexplode(F.array(F.lit(1.0), *coarse_columns)).alias("block", "factor"),
    )
    block_values = F.when(F.col("block") == 0, F.col("_own")).otherwise(F.col("_sums"))
    cells_df = blocks_df.select(
        "_key", "block", "factor", F.posexplode(block_values).alias("index", "value")
    )
    total = F.sum(F.col("factor") * F.col("value"))
    return cells_df.groupBy("_key", "block", "index").agg(
        F.min("value"), F.max("value"), total
    )


def grouped_moments(
    df: DataFrame,
    key: ColumnOrName,
    columns: Sequence[str],
    coarse_columns: Sequence[str] = (),
) -> defaultdict[Hashable, Moments]:
    """Compute the moments of non-null double columns per low-cardinality key (such as a fold) in a single pass.

    Rows are pre-aggregated by ``coarse_columns``, so the cross products of those columns add no per-row cost.
    Any column can be treated as coarse, but this only helps when their combined cardinality is low.
    """
    num_columns = len(columns)
    upper_indices = np.transpose(np.triu_indices(1 + num_columns))
    moments = defaultdict(lambda: Moments.of_no_rows(num_columns, len(coarse_columns)))
    for group, block, index, min_value, max_value, total in _moment_cells(
        df, as_column(key), columns, coarse_columns
    ).collect():
        if block == 0 and index < num_columns:
            moments[group].lows[index] = min_value
        elif block == 0 and index < 2 * num_columns:
            moments[group].highs[index - num_columns] = max_value
        else:
            i, j = (
                (num_columns + block, index)
                if block
                else upper_indices[index - 2 * num_columns]
            )
            moments[group].products[i, j] = moments[group].products[j, i] = total
    return moments


def cross_product_matrix(rows: np.ndarray) -> np.ndarray:
    """Return the cross-product matrix of a batch of rows, including the intercept, laid out as in :class:`Moments`."""
    design_matrix = np.column_stack([np.ones(len(rows)), rows])
    return design_matrix.T @ design_matrix


def covariance_matrix(products: np.ndarray) -> np.ndarray:
    """Compute the population covariance matrix from cross-product sums. Returns zeros if there are no rows."""
    count = max(products[0, 0], 1.0)
    means = products[0, 1:] / count
    return products[1:, 1:] / count - np.outer(means, means)

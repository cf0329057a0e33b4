"""Single-pass pairwise Pearson correlations and correlation-based predictor screening."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from timepoint.operators import moments
from timepoint.operators.columns import columns_of_type, is_complete
from timepoint.workspace import create_small_df


def _pairwise_correlations(
    df: DataFrame, columns: Sequence[str], coarse: Collection[str]
) -> dict[tuple[str, str], float | None]:
    fine, coarse = [name for name in columns if name not in coarse], [
        name for name in columns if name in coarse
    ]
    columns = [*fine, *coarse]
    complete = is_complete(df, columns)
    centered_df = moments.shift_to_origin(
        df, columns, moments.pick_origin(df.filter(complete), columns)
    )
    # Use the predicate as a grouping key: as a filter, it would evaluate every derived column two more times.
    covariance = moments.covariance_matrix(
        moments.grouped_moments(centered_df, complete, fine, coarse)[True].products
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 0))
    scale = np.outer(stddev, stddev)
    return {
        (a, b): (
            float(np.clip(covariance[i, j] / scale[i, j], -1, 1))
            if scale[i, j] > 0
            else None
        )
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    }


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None, coarse: Collection[str] = ()
) -> DataFrame:
    """Return Pearson's ``r`` for every ordered pair of columns over complete rows, or null if either is constant.

    List columns with low combined cardinality in ``coarse`` to reduce computation.
    """
    corr = _pairwise_correlations(
        df, columns_of_type(df, NumericType) if columns is None else columns, coarse
    )
    rows = [(a, b, value) for (a, b), value in corr.items()]
    return create_small_df(
        df.sparkSession, rows, "variable_a string, variable_b string, r double"
    )


def screen_predictors(
    df: DataFrame,
    candidates: Sequence[str],
    label: str,
    threshold: float = 0.8,
    coarse: Collection[str] = (),
) -> DataFrame:
    """Rank candidates by absolute correlation with the label and reject those collinear with a stronger one.

    A candidate is selected unless it is constant or its absolute correlation with an already selected
    predictor is at least ``threshold``. ``blocked_by`` names the first such predictor.
    """
    corr = _pairwise_correlations(df, [*candidates, label], coarse)

    def sort_key(name: str) -> tuple[bool, float, str]:
        # Round so that columns that are exact multiples of each other tie and are ordered by name.
        return corr[name, label] is None, -round(abs(corr[name, label] or 0), 6), name

    selected, rows = [], []
    for position, name in enumerate(sorted(candidates, key=sort_key), start=1):
        blocked_by = next(
            (other for other in selected if abs(corr[name, other] or 0) >= threshold),
            None,
        )
        if corr[name, label] is not None and blocked_by is None:
            selected.append(name)
        rows.append((name, position, corr[name, label], name in selected, blocked_by))
    schema = (
        "variable string, position int, label_r double, kept boolean, blocked_by string"
    )
    return create_small_df(df.sparkSession, rows, schema)

"""The two aggregations that reduce model rows to per-fold sufficient statistics (sums of products).

Sums are computed over each row's *raw* values: 1, the scaled columns and the label shifted to an
origin, and the ordinal code under each ranking. Encoding is linear in these values, so each fold's
encoder can be applied to the sums afterwards without rescanning the data. *Encoded* values are
ordered as: ordinal code, standardised columns, the constant 1, the label.
"""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators import moments
from timepoint.operators.scaling import Scale
from timepoint.regression.equations import CONSTANT, LABEL, EncodedRows
from timepoint.regression.features import FeatureSpec, NumericEncoder
from timepoint.regression.ordinals import fit_rankings, with_ordinal_codes
from timepoint.workspace import run_concurrently


class RawFeatureRows:
    """Model rows with a ``fold`` column and their raw values. Training sets with equal rankings share a code column."""

    def __init__(
        self, df: DataFrame, spec: FeatureSpec, training_sets: Iterable[Collection[int]]
    ):
        self.spec = spec
        self.columns = (*spec.scaled, spec.label)
        self.origin, self.rankings = run_concurrently(
            df.sparkSession,
            lambda: moments.pick_origin(df, self.columns),
            lambda: fit_rankings(df, spec.ordinal, list(map(frozenset, training_sets))),
        )
        self.codes = {
            ranking: f"_code_{i}"
            for i, ranking in enumerate(dict.fromkeys(self.rankings.values()))
        }
        self.table = with_ordinal_codes(
            moments.shift_to_origin(df, self.columns, self.origin),
            spec.ordinal,
            self.codes,
        )


class NumericSums:
    """Per-fold cross-products of the raw values. Their size depends only on the spec."""

    def __init__(self, raw_rows: RawFeatureRows):
        self._raw = raw_rows
        self._folds = moments.grouped_moments(
            raw_rows.table, "fold", raw_rows.columns, list(raw_rows.codes.values())
        )

    def _within(self, folds: Collection[int]) -> moments.Moments:
        return reduce(operator.add, (self._folds[fold] for fold in sorted(folds)))

    def varying(self, folds: Collection[int]) -> np.ndarray:
        """Return a mask over the scaled columns and then the label, true for those that are non-constant in the folds."""
        combined_moments = self._within(folds)
        return combined_moments.lows < combined_moments.highs

    def fit_encoder(self, folds: Collection[int]) -> NumericEncoder:
        """Fit an encoder using only the rows of one training set."""
        size = len(self._raw.columns) + 1
        products = self._within(folds).products[:size, :size]
        means = self._raw.origin + products[0, 1:] / max(products[0, 0], 1)
        variances = np.diag(moments.covariance_matrix(products))
        stddevs = np.sqrt(np.where(self.varying(folds) & (variances > 0), variances, 1))
        scales = map(Scale, means[:LABEL].tolist(), stddevs[:LABEL].tolist())
        return NumericEncoder(self._raw.rankings[frozenset(folds)], tuple(scales))

    def encoded(self, folds: Collection[int], encoder: NumericEncoder) -> EncodedRows:
        """Apply a training set's encoder to the sums of any set of folds."""
        products = self._within(folds).products
        origin = self._raw.origin
        label_index = len(self._raw.columns)
        encoding = np.zeros((len(products), label_index + 2))
        encoding[label_index + 1 + list(self._raw.codes).index(encoder.ranking), 0] = 1
        for i, scale in enumerate(encoder.scales):
            encoding[1 + i, 1 + i] = 1 / scale.spread
            encoding[0, 1 + i] = (origin[i] - scale.centre) / scale.spread
        encoding[0, CONSTANT] = encoding[label_index, LABEL] = 1
        encoding[0, LABEL] = origin[LABEL]
        return EncodedRows(frozenset(folds), encoding, encoding.T @ products @ encoding)


def compute_level_sums(raw_rows: RawFeatureRows) -> DataFrame:
    """Compute per-``fold`` co-occurrence counts (``records``) for each observed pair of ``term`` and ``other``.

    Diagonal pairs also carry the ``sums`` of their rows' raw values. Rows are first pre-aggregated by
    their full combination of levels, and each combination is exploded to one row per pair of one-hot columns.
    """
    values = [F.lit(1.0), *raw_rows.columns, *raw_rows.codes.values()]
    preaggregated_df = raw_rows.table.groupBy("fold", *raw_rows.spec.onehot).agg(
        F.array(*map(F.sum, values)).alias("sums")
    )
    terms = raw_rows.spec.level_terms()
    pairs = [
        F.struct(a.alias("term"), b.alias("other"))
        for i, a in enumerate(terms)
        for b in terms[i:]
    ]
    pairs_df = preaggregated_df.select(
        "fold",
        F.inline(F.array(*pairs)),
        "sums",
        F.col("sums")[0].alias(RECORD_COUNT_COLUMN),
    )
    on_diagonal = F.col("term") == F.col("other")
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(len(values))))
    return (
        pairs_df.withColumn("sums", F.when(on_diagonal, F.col("sums")))
        .groupBy("fold", "term", "other")
        .agg(
            F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
            F.when(on_diagonal, totals).alias("sums"),
        )
    )

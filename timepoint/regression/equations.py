"""Build, solve and score the normal equations of linear models from aggregated cross-products.

The Gram matrix has one row per one-hot level and per numeric value. It grows with the transit network, so the matrix
and the level coefficients are kept as DataFrames. Arrays indexed by *input* are ordered as: model inputs, constant, label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.arrays import dot
from timepoint.functions.common import nested_literal
from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.regression.features import FeatureSpec, get_input_index, get_term_prefix
from timepoint.regression.levels import LevelTable, estimate_broadcast_bytes
from timepoint.regression.solver import BlockSystems, ConvergenceError, SolverConfig
from timepoint.workspace import materialize, create_small_df

# Indices of the constant 1 and the label in every array indexed by input or by numeric value.
CONSTANT, LABEL = -2, -1


@dataclass(frozen=True)
class EncodedRows:
    """Summary statistics for a set of folds under a given encoder."""

    folds: frozenset[int]
    level_encoding: np.ndarray
    """Matrix that maps a level's ``sums`` to its cross-products with the encoded numeric values."""
    numeric_products: np.ndarray

    @property
    def records(self) -> int:
        """Row count, read from the constant's cross-product with itself."""
        return round(self.numeric_products[CONSTANT, CONSTANT])


class Solutions:
    """Fitted coefficients for every combination of system (training set) and hyperparameter setting."""

    def __init__(
        self,
        coefficients: DataFrame,
        level_sums: DataFrame,
        spec: FeatureSpec,
        shape: tuple[int, int],
    ):
        self._coefficients = coefficients
        self._level_sums = level_sums
        self._onehot = len(spec.onehot)
        totals = np.zeros((*shape, len(spec.inputs) + 2, 2))
        by_input = coefficients.groupBy("system", "setting", get_input_index("term"))
        for system, setting, input_index, *values in by_input.agg(
            F.sum("coefficient"), estimate_broadcast_bytes()
        ).collect():
            totals[system, setting, input_index] = values
        self.is_finite = np.isfinite(totals).all()
        self._sizes = totals[..., : self._onehot, 1].astype(int)
        self.numeric = totals[..., self._onehot :, 0]
        """Per system and setting: ordinal and scaled coefficients, the intercept, and 0 for the label."""

    def levels(self, system: int, setting: int) -> LevelTable:
        """Return the ``term`` and ``coefficient`` of each one-hot level fitted by one model."""
        is_model_level = (
            (F.col("system") == system)
            & (F.col("setting") == setting)
            & (get_input_index("term") < self._onehot)
        )
        levels_df = self._coefficients.filter(is_model_level).select(
            "term", "coefficient"
        )
        return LevelTable(levels_df, self._sizes[system, setting].tolist())

    @cached_property
    def _weighted_sums(self) -> dict[tuple[int, int], list[list]]:
        """Coefficient-weighted level sums by fold and input pair, cached so that all scores share one query."""
        other_coefficients = self._coefficients.toDF(
            "system", "setting", "other", "factor"
        )
        pairs = self._level_sums.join(self._coefficients, "term").join(
            other_coefficients, ["system", "setting", "other"]
        )
        values = F.array_prepend(
            F.coalesce("sums", F.array()), F.col(RECORD_COUNT_COLUMN) * F.col("factor")
        )
        keys = [
            "system",
            "setting",
            "fold",
            get_input_index("term").alias("i"),
            get_input_index("other").alias("j"),
        ]
        exploded = pairs.select(
            *keys, "coefficient", F.posexplode(values).alias("position", "value")
        )
        totals = exploded.groupBy(exploded.drop("coefficient", "value").columns).agg(
            F.sum(exploded.coefficient * exploded.value)
        )
        sums_by_model = {}
        for system, setting, *rest in zip(*totals.toArrow().to_pydict().values()):
            sums_by_model.setdefault((system, setting), []).append(rest)
        return sums_by_model

    def contribution_products(
        self, system: int, setting: int, encoded_rows: EncodedRows
    ) -> np.ndarray:
        """Return the Gram matrix of each input's contribution to a model's prediction, the constant and the label."""
        level_products = np.zeros((self._onehot, self._onehot))
        raw_products = np.zeros((self._onehot, len(encoded_rows.level_encoding)))
        for fold, i, j, position, value in self._weighted_sums.get(
            (system, setting), ()
        ):
            if fold in encoded_rows.folds and position:
                raw_products[i, position - 1] += value
            elif fold in encoded_rows.folds:
                level_products[i, j] = level_products[j, i] = (
                    level_products[i, j] + value
                )
        weights = np.append(self.numeric[system, setting, :CONSTANT], [1, 1])
        cross_products = raw_products @ encoded_rows.level_encoding * weights
        return np.block(
            [
                [level_products, cross_products],
                [
                    cross_products.T,
                    encoded_rows.numeric_products * np.outer(weights, weights),
                ],
            ]
        )


class NormalEquations:
    """Builds and solves the normal equations for any set of folds from materialized level sums."""

    def __init__(self, level_sums: DataFrame, spec: FeatureSpec, solver: SolverConfig):
        self._level_sums = materialize(level_sums)
        self._spec = spec
        self._solver = solver
        self._numeric_terms = [
            get_term_prefix(input_index)
            for input_index in range(len(spec.onehot), len(spec.inputs) + 2)
        ]
        entries_per_pair = F.when(
            F.col("term") == F.col("other"), 1 + 2 * len(self._numeric_terms)
        ).otherwise(2)
        pairs = self._level_sums.groupBy("term", "other").agg(
            F.collect_list("fold").alias("folds")
        )
        by_fold = pairs.select("*", F.explode("folds").alias("fold")).groupBy(
            "fold", get_input_index("term").alias("input")
        )
        entry_count = F.sum(entries_per_pair / F.size("folds")).alias("size")
        self._inputs = by_fold.agg(F.min("term").alias("first"), entry_count).collect()

    def _first_levels(self, folds: frozenset[int]) -> list[str]:
        candidates = sorted(
            (row.first, row.input) for row in self._inputs if row.fold in folds
        )
        return list(
            {input_index: term for term, input_index in reversed(candidates)}.values()
        )

    def _entries(self, systems: Sequence[EncodedRows]) -> DataFrame:
        """Return each system's full symmetric matrix in coordinate format: ``term``, ``other``, ``value``."""
        terms = self._numeric_terms
        system = F.col("system")
        folds = nested_literal(
            [sorted(encoded_rows.folds) for encoded_rows in systems],
            "array<array<int>>",
        )
        system_sums = self._level_sums.select(
            "*", F.posexplode(folds).alias("system", "folds")
        )
        system_sums = system_sums.filter(F.array_contains("folds", F.col("fold")))
        encoding = nested_literal(
            [encoded_rows.level_encoding.T.tolist() for encoded_rows in systems],
            "array<array<array<double>>>",
        )
        encoded = F.map_from_arrays(
            F.lit(terms),
            F.transform(encoding[system], lambda weights: dot(weights, "sums")),
        )
        upper = system_sums.select(
            system, "term", "other", F.col(RECORD_COUNT_COLUMN).alias("value")
        ).union(
            system_sums.filter(F.isnotnull("sums")).select(
                system, "term", F.explode(encoded)
            )
        )
        lower = upper.filter(F.col("term") != F.col("other")).select(
            system, "other", "term", "value"
        )
        products = np.ndenumerate(
            [encoded_rows.numeric_products for encoded_rows in systems]
        )
        numeric_entries = [
            (system_index, terms[i], terms[j], value)
            for (system_index, i, j), value in products
        ]
        numeric_entries = create_small_df(
            upper.sparkSession,
            numeric_entries,
            "system int, term string, other string, value double",
        )
        entries = upper.union(lower).union(numeric_entries.coalesce(1))
        return entries.groupBy(system, "term", "other").agg(
            F.sum("value").alias("value")
        )

    def solve(
        self,
        systems: Sequence[EncodedRows],
        active_mask: np.ndarray,
        penalties: np.ndarray,
    ) -> Solutions:
        """Minimise the L2-penalised squared error, with the mask and penalties indexed by system, setting and input.

        Coefficients are fixed at 0 for inactive inputs and for each one-hot column's first (reference) level.
        """
        entries = self._entries(systems)
        shape = active_mask.shape[:2]
        reference_levels = nested_literal(
            [self._first_levels(encoded_rows.folds) for encoded_rows in systems],
            "array<array<string>>",
        )
        rhs = entries.filter(
            F.col("other") == self._numeric_terms[LABEL]
        ).withColumnRenamed("value", "r")
        rhs = rhs.filter(
            ~F.array_contains(reference_levels[F.col("system")], F.col("term"))
        )
        penalties_by_setting = nested_literal(
            np.where(active_mask, penalties, -1).tolist(), "array<array<array<double>>>"
        )[F.col("system")]
        unknowns = rhs.select(
            "system",
            "term",
            "r",
            F.posexplode(penalties_by_setting).alias("setting", "penalty"),
        )
        unknowns = unknowns.withColumn(
            "penalty", F.col("penalty")[get_input_index("term")]
        ).filter("penalty >= 0")
        max_entries = (
            round(sum(row.size for row in self._inputs)) + len(self._numeric_terms) ** 2
        )
        coefficients = BlockSystems(entries, shape, max_entries, self._solver).solve(
            unknowns
        )
        solutions = Solutions(coefficients, self._level_sums, self._spec, shape)
        if not solutions.is_finite:
            raise ConvergenceError(self._solver)
        return solutions

"""Distributed solver for batches of sparse, symmetric linear systems.

Terms are hash-partitioned into blocks of bounded size, and tasks solve each diagonal block independently. Coupling
between blocks is then resolved by flexible conjugate gradients (Notay, 2000), with the block solves as a block-Jacobi
preconditioner. Every iteration is materialized to shared storage. For each model, the driver receives only four inner
products and the values of a bounded number of hubs (high-degree terms).

A *model* is a pair of a ``system``, which defines the matrix, and a ``setting``, which defines the terms and penalties.
"""

from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import nested_literal
from timepoint.operators.batches import apply_cogrouped
from timepoint.workspace import release_materialized, materialize

MAX_HUBS = 4096
# Search directions needn't be exact, so block solves after the first use this looser tolerance.
DIRECTION_TOLERANCE = 1e-3

_MODEL_KEYS = ["system", "setting"]
# Per-term state: the estimate x, its residual r, the previous search direction p, and the matrix-vector product q = Ap.
_CARRIED_COLUMNS = ["penalty", "x", "r", "p", "q"]
_STATE_SCHEMA = "system int, setting int, term string, " + ", ".join(
    f"{name} double" for name in (*_CARRIED_COLUMNS, "z", "w")
)


@dataclass(frozen=True)
class SolverConfig:
    """Block size and convergence criteria for the solver."""

    block_entries: int = 4_000_000
    """Approximate maximum number of matrix entries per task."""
    tolerance: float = 1e-8
    """Relative tolerance: iteration stops once the residual norm falls to this fraction of its initial value."""
    max_iterations: int = 5000
    """Iteration limit. A fit that exceeds it raises :class:`ConvergenceError`."""


class ConvergenceError(RuntimeError):
    """Raised when the solver fails to converge to the configured tolerance."""

    def __init__(self, solver: SolverConfig):
        super().__init__(f"No convergence after {solver.max_iterations} iterations.")


def _solve_block(
    entries: pa.Table, state: pa.Table, tolerance: float, max_iterations: int
) -> pa.Table:
    """Solve one block for each setting, adding the solution ``z`` (NaN if not converged) and the block times ``z``, ``w``.

    Uses conjugate gradients, which find one of the optima even if the features are collinear.
    """
    terms = pc.unique(state["term"]).sort()
    row, column = (
        pc.index_in(entries[side], terms).fill_null(-1).to_numpy()
        for side in ("term", "other")
    )
    in_block = (row >= 0) & (column >= 0)
    row = row[in_block].astype(int)
    column = column[in_block].astype(int)
    values = entries["value"].to_numpy()[in_block]
    diagonal = np.bincount(row, values * (row == column), len(terms))
    term_indices = pc.index_in(state["term"], terms).to_numpy()
    settings = state["setting"].to_numpy()
    solutions, products = np.zeros((2, len(state)))
    for mask in (settings == setting for setting in np.unique(settings)):
        rhs, penalty, inv_diagonal, z = np.zeros((4, len(terms)))
        rhs[term_indices[mask]], penalty[term_indices[mask]] = (
            state["r"].to_numpy()[mask],
            state["penalty"].to_numpy()[mask],
        )
        free_indices = term_indices[mask][(diagonal + penalty)[term_indices[mask]] > 0]
        inv_diagonal[free_indices] = 1 / (diagonal + penalty)[free_indices]
        residual, direction = rhs, rhs * inv_diagonal
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(max_iterations):
            product = (
                np.bincount(row, values * direction[column], len(terms))
                + penalty * direction
            )
            if (
                norm_sq <= tolerance**2 * initial_norm_sq
                or (curvature := direction @ product) <= 0
            ):
                break
            z = z + norm_sq / curvature * direction
            residual = residual - norm_sq / curvature * product
            norm_sq, prev_norm_sq = residual**2 @ inv_diagonal, norm_sq
            direction = residual * inv_diagonal + norm_sq / prev_norm_sq * direction
        else:
            z = np.full(len(terms), np.nan)
        solutions[mask], products[mask] = (
            z[term_indices[mask]],
            (rhs - residual)[term_indices[mask]],
        )
    return (
        state.select([*_MODEL_KEYS, "term", *_CARRIED_COLUMNS])
        .append_column("z", [solutions])
        .append_column("w", [products])
    )


def _lookup_per_model(values: np.ndarray) -> Column:
    return nested_literal(values.astype(float).tolist(), "array<array<double>>")[
        F.col("system")
    ][F.col("setting")]


def _top_terms_by_diagonal(entries: DataFrame, limit: int) -> list[str]:
    """Return the terms with the largest diagonal entries: numeric inputs, the intercept and the most frequent levels."""
    weights = (
        entries.filter(F.col("term") == F.col("other"))
        .groupBy("term")
        .agg(F.max("value").alias("weight"))
    )
    return [
        row.term
        for row in weights.orderBy(F.desc("weight"), "term").limit(limit).collect()
    ]


class BlockSystems:
    """Block solver for sparse matrices (``system``, ``term``, ``other``, ``value``) of at most ``size`` entries each."""

    def __init__(
        self,
        entries: DataFrame,
        shape: tuple[int, int],
        size: int,
        solver: SolverConfig,
    ):
        self._entries = entries
        self._shape = shape
        self._solver = solver
        self._blocks = max(-(-size // solver.block_entries), 1)
        self._block = {
            side: F.pmod(F.hash(side), F.lit(self._blocks))
            for side in ("term", "other")
        }
        if self._blocks > 1:
            # The terms with the largest diagonals are nearly collinear and barely regularised by the penalty. Splitting
            # them across blocks slows convergence, so they share an extra block, sized to fit one task even if dense.
            self._entries = materialize(entries)
            top_terms = _top_terms_by_diagonal(
                self._entries, isqrt(solver.block_entries)
            )
            for side, hashed_block in self._block.items():
                self._block[side] = F.when(
                    F.col(side).isin(top_terms), self._blocks
                ).otherwise(hashed_block)
            self._blocks += 1

    def _within_blocks(
        self, entries: DataFrame, state: DataFrame, tolerance: float
    ) -> DataFrame:
        task_id = F.col("system") * self._blocks + self._block["term"]
        solve = partial(
            _solve_block,
            tolerance=tolerance,
            max_iterations=self._solver.max_iterations,
        )
        in_block_entries = entries.filter(self._block["term"] == self._block["other"])
        return materialize(
            apply_cogrouped(
                in_block_entries,
                state,
                task_id,
                self._shape[0] * self._blocks,
                solve,
                _STATE_SCHEMA,
            )
        )

    def _across_blocks(
        self, entries: DataFrame, hubs: DataFrame, state: DataFrame
    ) -> DataFrame:
        """Add the contributions of the off-diagonal blocks to the matrix-vector product ``w``."""
        cross_block_entries = entries.filter(
            self._block["term"] != self._block["other"]
        )
        join_keys = ["system", "other"]
        vectors = state.select(*_MODEL_KEYS, F.col("term").alias("other"), "z")
        hub_entries = cross_block_entries.join(
            F.broadcast(vectors.join(hubs, "other", "semi")), join_keys
        )
        # Materialized vectors look small to Spark, so without the hint it would collect and broadcast them every iteration.
        non_hub_entries = cross_block_entries.join(hubs, "other", "anti").join(
            vectors.hint("shuffle_hash"), join_keys
        )
        partial_products = hub_entries.unionByName(non_hub_entries).select(
            *_MODEL_KEYS, "term", (F.col("value") * F.col("z")).alias("w")
        )
        # Aggregate the state together with the partial products to avoid a join afterwards.
        grouped = state.unionByName(partial_products, allowMissingColumns=True).groupBy(
            *_MODEL_KEYS, "term"
        )
        aggregated = grouped.agg(
            *(F.max(name).alias(name) for name in (*_CARRIED_COLUMNS, "z")),
            F.sum("w").alias("w"),
        )
        return materialize(aggregated.filter(F.isnotnull("r")))

    def _settled(self, block_solutions: DataFrame) -> DataFrame:
        """Run flexible conjugate gradients from the initial block solutions until every model has converged."""
        entries = self._entries
        # Hubs, such as the intercept, co-occur with a large share of all terms. Broadcast their values to avoid a skewed join.
        hubs = (
            entries.groupBy("other")
            .count()
            .filter(F.col("count") > entries.count() / MAX_HUBS)
        )
        hubs = F.broadcast(materialize(hubs.select("other")))
        x, r, p, q, z, w = map(F.col, "xrpqzw")
        threshold, stale_states = None, []
        for _ in range(self._solver.max_iterations):
            state = self._across_blocks(entries, hubs, block_solutions)
            release_materialized(block_solutions, *stale_states)
            inner_products = np.zeros((*self._shape, 4))
            totals = state.groupBy(_MODEL_KEYS).agg(
                *map(F.sum, (z * r, z * w, z * q, p * q))
            )
            for system, setting, *values in totals.collect():
                inner_products[system, setting] = values
            if np.isnan(inner_products).any():
                break
            norm_sq, z_dot_w, z_dot_q, prev_curvature = np.moveaxis(
                inner_products, -1, 0
            )
            threshold = (
                self._solver.tolerance**2 * norm_sq if threshold is None else threshold
            )
            beta = -z_dot_q / np.where(prev_curvature > 0, prev_curvature, np.inf)
            curvature = z_dot_w + beta * z_dot_q
            if not (is_active := (norm_sq > threshold) & (curvature > 0)).any():
                release_materialized(entries)
                return state.withColumnRenamed("x", "coefficient")
            beta_col = _lookup_per_model(beta)
            step_size = _lookup_per_model(
                norm_sq / np.where(is_active, curvature, np.inf)
            )
            next_state = state.withColumns(
                {"p": z + beta_col * p, "q": w + beta_col * q}
            )
            next_state = next_state.withColumns(
                {
                    "x": x + step_size * p,
                    "r": (r - step_size * q) * _lookup_per_model(is_active),
                }
            )
            block_solutions = self._within_blocks(
                entries, next_state, DIRECTION_TOLERANCE
            )
            stale_states = [state]
        raise ConvergenceError(self._solver)

    def solve(self, unknowns: DataFrame) -> DataFrame:
        """Solve for each model's ``coefficient`` per term, given the right-hand side ``r`` and ``penalty``; NaN if unsolved."""
        initial_state = unknowns.withColumns(dict.fromkeys("xpq", F.lit(0.0)))
        block_solutions = self._within_blocks(
            self._entries, initial_state, self._solver.tolerance
        )
        # A single block has no cross-block coupling, so its solution is already final.
        solution = (
            block_solutions.withColumnRenamed("z", "coefficient")
            if self._blocks == 1
            else self._settled(block_solutions)
        )
        return solution.select(*_MODEL_KEYS, "term", "coefficient")

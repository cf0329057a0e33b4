"""OLS and ridge regression on any combination of folds, using sufficient statistics computed once."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.regression.equations import CONSTANT, LABEL, NormalEquations, Solutions
from timepoint.regression.features import FeatureSpec, NumericEncoder
from timepoint.regression.model import LinearModel
from timepoint.regression.solver import SolverConfig
from timepoint.regression.sums import NumericSums, RawFeatureRows, compute_level_sums
from timepoint.workspace import run_concurrently


@dataclass(frozen=True)
class ModelParams:
    """Hyperparameters for minimising the mean squared error plus ``alpha`` times the sum of squared coefficients.

    The intercept is never penalised. Features listed in ``without`` are excluded.
    """

    alpha: float = 0.0
    fit_intercept: bool = True
    without: frozenset[str] = frozenset()

    @property
    def model(self) -> str:
        """The model type: ``ols`` if ``alpha`` is zero, otherwise ``ridge``."""
        return "ridge" if self.alpha else "ols"


@dataclass(frozen=True)
class Score:
    """Evaluation metrics for a fit. ``r2`` uses the evaluated rows' mean label, and is None if the label is constant."""

    records: int
    r2: float | None
    rmse: float | None
    inputs: Sequence[str]
    covariance: np.ndarray
    """Covariance matrix of the features' contributions to the prediction."""

    def strength(self, inputs: Iterable[str]) -> float:
        """Return the population standard deviation of these features' combined contribution to the prediction."""
        indices = [self.inputs.index(name) for name in inputs]
        return math.sqrt(max(self.covariance[np.ix_(indices, indices)].sum(), 0))


@dataclass(frozen=True)
class Fits:
    """The results of fitting several parameter sets on the same training set."""

    settings: Mapping[ModelParams, int]
    """Maps each parameter set to its index in ``solutions``."""
    encoder: NumericEncoder
    solutions: Solutions
    system: int

    def only(self, param_grid: Iterable[ModelParams]) -> "Fits":
        """Return only the fits for the given parameter sets, in the order given."""
        return replace(
            self, settings={params: self.settings[params] for params in param_grid}
        )


class Trainer:
    """Fits and scores linear models on a DataFrame with an integer ``fold`` column.

    ``training_sets`` lists the combinations of folds that will be fitted; any folds can be scored.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: FeatureSpec,
        training_sets: Iterable[Collection[int]],
        solver: SolverConfig = SolverConfig(),
    ):
        self.spec = spec
        raw_features = RawFeatureRows(df, spec, training_sets)
        self._numeric, self._equations = run_concurrently(
            df.sparkSession,
            lambda: NumericSums(raw_features),
            lambda: NormalEquations(compute_level_sums(raw_features), spec, solver),
        )

    def fit_all(
        self,
        training_sets: Sequence[Collection[int]],
        param_grid: Sequence[ModelParams],
    ) -> list[Fits]:
        """Fit an encoder per training set, then fit every parameter set on each one in a single solver run."""
        encoders = [self._numeric.fit_encoder(folds) for folds in training_sets]
        systems = list(map(self._numeric.encoded, training_sets, encoders))
        inputs = self.spec.inputs
        active_masks = []
        penalties = []
        for stats in systems:
            constant_inputs = {
                name
                for name, varies in zip(
                    self.spec.scaled, self._numeric.varying(stats.folds)
                )
                if not varies
            }
            excluded_masks = [
                np.isin(inputs, [*params.without, *constant_inputs])
                for params in param_grid
            ]
            active_masks.append(
                [
                    [*~mask, params.fit_intercept, False]
                    for mask, params in zip(excluded_masks, param_grid)
                ]
            )
            penalties.append(
                [
                    [params.alpha * stats.records] * len(inputs) + [0.0, 0.0]
                    for params in param_grid
                ]
            )
        solutions = self._equations.solve(
            systems, np.array(active_masks), np.array(penalties)
        )
        param_indices = {params: index for index, params in enumerate(param_grid)}
        return [
            Fits(param_indices, encoder, solutions, system_index)
            for system_index, encoder in enumerate(encoders)
        ]

    def fit(self, folds: Collection[int], param_grid: Sequence[ModelParams]) -> Fits:
        """Run :meth:`fit_all` on a single training set."""
        return self.fit_all([folds], param_grid)[0]

    def score(self, fits: Fits, folds: Collection[int]) -> list[Score]:
        """Evaluate each fitted parameter set on the given folds."""
        stats = self._numeric.encoded(folds, fits.encoder)
        inputs = self.spec.inputs
        label_varies = self._numeric.varying(folds)[LABEL]
        scores = []
        for param_index in fits.settings.values():
            second_moments = fits.solutions.contribution_products(
                fits.system, param_index, stats
            ) / max(stats.records, 1)
            intercept = fits.solutions.numeric[fits.system, param_index, CONSTANT]
            # A row's error is the sum of the feature contributions plus the intercept minus the label.
            error_weights = np.array([1.0] * len(inputs) + [intercept, -1.0])
            mse = max(float(error_weights @ second_moments @ error_weights), 0.0)
            covariance = second_moments - np.outer(
                second_moments[CONSTANT], second_moments[CONSTANT]
            )
            r2 = 1 - mse / float(covariance[LABEL, LABEL]) if label_varies else None
            rmse = math.sqrt(mse) if stats.records else None
            scores.append(
                Score(stats.records, r2, rmse, inputs, covariance[:CONSTANT, :CONSTANT])
            )
        return scores

    def model(self, fits: Fits, params: ModelParams) -> LinearModel:
        """Build the model for one fitted parameter set, ready to predict or be saved."""
        *coefficients, intercept, _ = fits.solutions.numeric[
            fits.system, fits.settings[params]
        ].tolist()
        levels = fits.solutions.levels(fits.system, fits.settings[params])
        return LinearModel(
            self.spec, fits.encoder, levels, tuple(coefficients), intercept
        )


def fit_linear(
    train_df: DataFrame,
    spec: FeatureSpec,
    alpha: float = 0.0,
    fit_intercept: bool = True,
    solver: SolverConfig = SolverConfig(),
) -> LinearModel:
    """Fit the encoders and a single model on all rows: OLS, or Gaussian ridge regression if ``alpha`` is non-zero."""
    params = ModelParams(alpha, fit_intercept)
    trainer = Trainer(train_df.withColumn("fold", F.lit(1)), spec, [{1}], solver)
    return trainer.model(trainer.fit({1}, [params]), params)

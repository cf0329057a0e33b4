"""Hyperparameter selection by cross-validated grid search."""

import math
from collections.abc import Collection, Iterable, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from timepoint.regression.features import FeatureSpec
from timepoint.regression.solver import SolverConfig
from timepoint.regression.training import Fits, Score, ModelParams, Trainer
from timepoint.workspace import create_small_df

# Default ridge penalties for the grid search.
RIDGE_ALPHAS = (0.001, 0.01, 0.1, 1.0)


def build_param_grid(alphas: Sequence[float] = RIDGE_ALPHAS) -> list[ModelParams]:
    """Build a grid of ordinary least squares and each ridge penalty, with and without an intercept."""
    return [
        ModelParams(float(alpha), fit_intercept)
        for alpha in (0, *alphas)
        for fit_intercept in (True, False)
    ]


class Trial(NamedTuple):
    """Mean R-squared across folds for one hyperparameter setting."""

    setting: ModelParams
    train_r2: float | None
    validation_r2: float | None


class SearchResult(NamedTuple):
    """All trials, and the best setting for each model type refitted on all folds."""

    trainer: Trainer
    trials: Sequence[Trial]
    winners: Fits

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial, with ``is_best`` flagging the best setting for each model type."""
        rows = [
            (
                params.model,
                params.alpha,
                params.fit_intercept,
                *scores,
                params in self.winners.settings,
            )
            for params, *scores in self.trials
        ]
        schema = "model string, alpha double, fit_intercept boolean, train_r2 double, validation_r2 double"
        return create_small_df(spark, rows, f"{schema}, is_best boolean")


def _mean_r2(scores: Iterable[Score]) -> float | None:
    r2_values = [score.r2 for score in scores if score.r2 is not None]
    return fmean(r2_values) if r2_values else None


def _trial_sort_key(trial: Trial) -> tuple[float, float, bool]:
    r2 = -math.inf if trial.validation_r2 is None else trial.validation_r2
    return -r2, trial.setting.alpha, not trial.setting.fit_intercept


def grid_search(
    df: DataFrame,
    spec: FeatureSpec,
    folds: Collection[int],
    param_grid: Sequence[ModelParams],
    solver: SolverConfig = SolverConfig(),
) -> SearchResult:
    """Cross-validate every setting, holding out each of ``folds`` and fitting the encoders and model on the rest.

    Rows in any other ``fold``, such as a test set, are excluded but can be scored afterwards. Ties
    are broken in favour of the smaller penalty, then the setting with an intercept.
    """
    folds = frozenset(folds)
    if len(folds) < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    training_sets = [folds, *(folds - {fold} for fold in folds)]
    trainer = Trainer(df, spec, training_sets, solver)
    # Fitting every setting on all folds in the same run is cheaper than refitting the best ones in a second run.
    full_fits, *cv_fits = trainer.fit_all(training_sets, param_grid)
    train_scores = [
        trainer.score(fits, folds - {fold}) for fits, fold in zip(cv_fits, folds)
    ]
    validation_scores = [
        trainer.score(fits, {fold}) for fits, fold in zip(cv_fits, folds)
    ]
    trials = [
        Trial(
            params,
            _mean_r2(scores[i] for scores in train_scores),
            _mean_r2(scores[i] for scores in validation_scores),
        )
        for i, params in enumerate(full_fits.settings)
    ]
    best_params = {}
    for trial in sorted(trials, key=_trial_sort_key):
        best_params.setdefault(trial.setting.model, trial.setting)
    return SearchResult(trainer, trials, full_fits.only(best_params.values()))

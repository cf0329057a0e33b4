"""Feature ablation and learning curve studies of model accuracy.

Each study takes a DataFrame whose ``split`` column is ``train`` or ``test``, and reuses one set of aggregates for all fits.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import first_match
from timepoint.functions.draws import SEED
from timepoint.operators.sampling import sample_draw
from timepoint.regression.features import FeatureSpec
from timepoint.regression.training import ModelParams, Trainer
from timepoint.workspace import create_small_df

_TEST, _TRAIN = 0, 1
_SCORES_SCHEMA = "train_r2 double, test_r2 double, test_rmse double"


def _build_holdout_trainer(df: DataFrame, spec: FeatureSpec) -> Trainer:
    fold = F.when(F.col("split") == "train", _TRAIN).otherwise(_TEST)
    return Trainer(df.withColumn("fold", fold), spec, [{_TRAIN}])


def get_predictor_groups(spec: FeatureSpec) -> dict[str, list[str]]:
    """Group the inputs by predictor, treating each sine/cosine pair as one predictor."""
    groups = {}
    for name in spec.inputs:
        groups.setdefault(name.removesuffix("_sin").removesuffix("_cos"), []).append(
            name
        )
    return groups


def eliminate_predictors(
    df: DataFrame,
    spec: FeatureSpec,
    alpha: float,
    predictors: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run recursive feature elimination, refitting and removing the weakest predictor at each step.

    A predictor's strength is the standard deviation of its contribution to the training set predictions.
    """
    trainer = _build_holdout_trainer(df, spec)
    remaining = dict(get_predictor_groups(spec) if predictors is None else predictors)
    removed, steps = frozenset(), []
    while remaining:
        fits = trainer.fit({_TRAIN}, [ModelParams(alpha, without=removed)])
        (train_score,), (test_score,) = trainer.score(fits, {_TRAIN}), trainer.score(
            fits, {_TEST}
        )
        strength, weakest = min(
            (train_score.strength(inputs), name) for name, inputs in remaining.items()
        )
        steps.append(
            (
                len(steps) + 1,
                len(remaining),
                weakest,
                strength,
                train_score.rmse,
                test_score.rmse,
            )
        )
        removed |= frozenset(remaining.pop(weakest))
    schema = "iteration int, predictors int, removed string, strength double, train_rmse double, test_rmse double"
    return create_small_df(df.sparkSession, steps, schema)


def compute_candidate_gains(
    df: DataFrame, spec: FeatureSpec, candidates: Sequence[str], alpha: float
) -> DataFrame:
    """Compute the test R-squared gain from adding candidates to the spec's other inputs: ``none``, each alone, and ``all``."""
    trainer = _build_holdout_trainer(df, spec)
    trials = {"none": (), **{name: (name,) for name in candidates}, "all": candidates}
    param_grid = [
        ModelParams(alpha, without=frozenset(candidates).difference(added))
        for added in trials.values()
    ]
    fits = trainer.fit({_TRAIN}, param_grid)
    train_scores, test_scores = (
        [trainer.score(fits.only([params]), {fold})[0] for params in param_grid]
        for fold in (_TRAIN, _TEST)
    )
    baseline_r2 = test_scores[0].r2
    results = [
        (
            added,
            train.r2,
            test.r2,
            test.rmse,
            None if baseline_r2 is None else test.r2 - baseline_r2,
        )
        for added, train, test in zip(trials, train_scores, test_scores)
    ]
    return create_small_df(
        df.sparkSession, results, f"added string, {_SCORES_SCHEMA}, test_gain double"
    )


def compute_learning_curve(
    df: DataFrame,
    spec: FeatureSpec,
    sample_sizes: Sequence[int],
    param_grid: Sequence[ModelParams],
    key: str,
    seed: int = SEED,
) -> DataFrame:
    """Score models fitted on nested samples of the training set, and on the full set (null ``sample_size``).

    The rows that each sample adds to the previous one form a fold, so each sample is a set of folds.
    """
    is_train = F.col("split") == "train"
    train_count = max(df.filter(is_train).count(), 1)
    random_value = sample_draw(key, seed)
    size_by_fold = dict(
        enumerate(chain(sorted(set(sample_sizes)), [None]), start=_TRAIN)
    )
    cases = [
        (F.lit(True) if size is None else random_value < size / train_count, fold)
        for fold, size in size_by_fold.items()
    ]
    folds_by_size = {
        size: range(_TRAIN, fold + 1) for fold, size in size_by_fold.items()
    }
    trainer = Trainer(
        df.withColumn("fold", first_match([(~is_train, _TEST), *cases])),
        spec,
        folds_by_size.values(),
    )
    results = []
    for (size, folds), fits in zip(
        folds_by_size.items(), trainer.fit_all(list(folds_by_size.values()), param_grid)
    ):
        for params, train, test in zip(
            fits.settings, trainer.score(fits, folds), trainer.score(fits, {_TEST})
        ):
            results.append(
                (
                    size,
                    params.model,
                    params.alpha,
                    train.records,
                    train.r2,
                    test.r2,
                    test.rmse,
                )
            )
    schema = (
        f"sample_size int, model string, alpha double, records bigint, {_SCORES_SCHEMA}"
    )
    return create_small_df(df.sparkSession, results, schema)

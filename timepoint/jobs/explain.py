"""Regression jobs: grid search with reports and diagnostics, and fitting and saving a single model.

``solver`` overrides fields of :class:`~timepoint.regression.solver.SolverConfig`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.draws import SEED
from timepoint.functions.times import WeekStart
from timepoint.operators.quality import cardinality, column_profile
from timepoint.operators.sampling import train_test_split
from timepoint.regression import diagnostics
from timepoint.regression.features import (
    LATENESS_FEATURES,
    STORED_INPUT_COLUMNS,
    prepare_model_rows,
)
from timepoint.regression.model import LinearModel
from timepoint.regression.selection import RIDGE_ALPHAS, grid_search, build_param_grid
from timepoint.regression.solver import SolverConfig
from timepoint.regression.training import Score, fit_linear
from timepoint.sources.csv_files import write_csv, write_csv_tables
from timepoint.sources.feature_store import (
    FileFormat,
    read_stop_calls,
    select_with_row_id,
)
from timepoint.sources.folders import Folder
from timepoint.workspace import run_concurrently, create_small_df, overwrite_table

_TEST_FOLD = 0
_RESULT_SCHEMA = "model string, split string, records bigint, alpha double, fit_intercept boolean, r2 double, rmse double"


def _format_metric(value: float | None) -> str:
    return "undefined" if value is None else f"{value:.4f}"


def _write_report(
    model: LinearModel, scores: Mapping[str, Score], folder: Folder
) -> None:
    """Write the scores, coefficients (descending) and intercept as text to the first unused ``report-N``."""
    header = [
        f"{split}: R2 {_format_metric(score.r2)}, RMSE {_format_metric(score.rmse)}, {score.records} records"
        for split, score in scores.items()
    ]
    header += ["", f"{'coefficient':>12} {'absolute':>12}  feature"]
    footer = f"\nintercept: {model.intercept:.4f}"
    header_footer_df = create_small_df(
        folder.spark, [(0, "\n".join(header)), (2, footer)], "part int, line string"
    )
    line = F.format_string(
        "%12.6f %12.6f  %s", "coefficient", F.abs("coefficient"), "feature"
    )
    body_df = model.coefficients().withColumns({"part": F.lit(1), "line": line})
    report_df = body_df.unionByName(header_footer_df, allowMissingColumns=True).orderBy(
        "part", F.desc("coefficient"), "term"
    )
    report_name = next(
        name for name in map("report-{}".format, count(1)) if not folder.holds(name)
    )
    report_df.select("line").write.mode("errorifexists").text(
        folder.child(report_name).path
    )


def _write_diagnostics(model: LinearModel, test: DataFrame, output: str) -> None:
    residuals_df = overwrite_table(
        diagnostics.residuals(model, test, ["row_id"]), f"{output}/residuals"
    )
    run_concurrently(
        test.sparkSession,
        lambda: overwrite_table(
            diagnostics.qq_normal(residuals_df, "row_id"), f"{output}/normal_quantiles"
        ),
        lambda: write_csv(
            diagnostics.residual_density(residuals_df), f"{output}/residual_density"
        ),
        lambda: write_csv(
            diagnostics.identity_line(residuals_df), f"{output}/identity_line"
        ),
    )


def _write_best_model(
    model: LinearModel, scores: Mapping[str, Score], test: DataFrame, output: str
) -> None:
    run_concurrently(
        test.sparkSession,
        lambda: _write_diagnostics(model, test, output),
        lambda: _write_report(model, scores, Folder(test.sparkSession, output)),
        lambda: model.save(f"{output}/model"),
    )


def explain(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "parquet",
    alphas: Sequence[float] = RIDGE_ALPHAS,
    test_size: float = 0.3,
    folds: int = 5,
    seed: int = SEED,
    week_start: WeekStart = "sun",
    solver: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Cross-validate OLS and ridge regression on a random split, and report on the best model of each type.

    Writes ``column_profile``, ``cardinality`` and ``search`` under ``output``. The ``ols`` and ``ridge``
    subdirectories each get the saved ``model``, a new numbered report and the test set diagnostics.
    """
    spec = replace(LATENESS_FEATURES, week_start=week_start)
    calls_df = select_with_row_id(
        read_stop_calls(spark, source, file_format), STORED_INPUT_COLUMNS
    )
    profile_tables = {
        "column_profile": column_profile(calls_df),
        "cardinality": cardinality(calls_df).drop("new_levels"),
    }
    split_df, _ = run_concurrently(
        spark,
        lambda: train_test_split(
            prepare_model_rows(calls_df, spec), "row_id", test_size, folds, seed
        ),
        lambda: write_csv_tables(profile_tables, output),
    )
    test_df = split_df.filter(F.col("split") == "test")
    training_folds = range(1, folds + 1)
    folds_df = split_df.fillna(_TEST_FOLD, "fold")
    search = grid_search(
        folds_df,
        spec,
        training_folds,
        build_param_grid(alphas),
        SolverConfig(**(solver or {})),
    )
    trainer = search.trainer
    best_fits = search.winners
    scores_by_split = {
        "train": trainer.score(best_fits, training_folds),
        "test": trainer.score(best_fits, [_TEST_FOLD]),
    }

    results = []
    write_tasks = [
        partial(write_csv, search.table(spark).coalesce(1), f"{output}/search")
    ]
    for index, params in enumerate(best_fits.settings):
        scores = {
            split: split_scores[index]
            for split, split_scores in scores_by_split.items()
        }
        model = trainer.model(best_fits, params)
        write_tasks.append(
            partial(
                _write_best_model, model, scores, test_df, f"{output}/{params.model}"
            )
        )
        results += [
            (
                params.model,
                split,
                score.records,
                params.alpha,
                params.fit_intercept,
                score.r2,
                score.rmse,
            )
            for split, score in scores.items()
        ]
    run_concurrently(spark, *write_tasks)
    return create_small_df(spark, results, _RESULT_SCHEMA)


def fit_model(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "parquet",
    alpha: float = RIDGE_ALPHAS[0],
    week_start: WeekStart = "sun",
    solver: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fit one linear model on all usable stop calls, save it for scoring, and return its coefficients."""
    spec = replace(LATENESS_FEATURES, week_start=week_start)
    train_df = prepare_model_rows(read_stop_calls(spark, source, file_format), spec)
    model = fit_linear(train_df, spec, alpha, solver=SolverConfig(**(solver or {})))
    model.save(output)
    return model.coefficient_table().orderBy("place")

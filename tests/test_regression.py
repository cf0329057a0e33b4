"""Compare regression fits from sufficient statistics with a dense least-squares reference."""

from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from tests.brute_force import fit_dense_ridge, build_design_matrix, load_usable_calls
from tests.support import (
    assert_same_table,
    read_csv_folder,
    read_text_folder,
    to_sorted_rows,
    write_table,
)
from timepoint.jobs.explain import explain
from timepoint.operators.sampling import nested_samples, train_test_split
from timepoint.plans import regression
from timepoint.regression import diagnostics, levels, ordinals, solver
from timepoint.regression.encoding import FeatureEncoder
from timepoint.regression.features import (
    LATENESS_FEATURES,
    FeatureSpec,
    prepare_model_rows,
)
from timepoint.regression.model import LinearModel
from timepoint.regression.solver import ConvergenceError, SolverConfig
from timepoint.regression.studies import get_predictor_groups
from timepoint.regression.training import ModelParams, Trainer, fit_linear
from timepoint.sources.tables import read_table, table_path
from timepoint.workspace import materialize, create_small_df

TOY_SPEC = FeatureSpec(
    onehot=("kind", "place"), ordinal="step", scaled=("x",), label="y"
)
TOY_SCHEMA = "kind string, place string, step int, x double, y double"


def to_pandas(df):
    return df.toArrow().to_pandas()


class RidgeProblem:
    """The train/test split of a data directory and its exact ridge solution."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.calls = load_usable_calls(data_dir)
        self.train = self.calls[self.calls.dataset != "new_year"]
        self.test = self.calls[self.calls.dataset == "new_year"]
        self.ridge = fit_dense_ridge(self.train, 0.001)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def problem(request):
    return RidgeProblem(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def awkward(awkward_dir):
    return RidgeProblem(awkward_dir)


def test_ridge_coefficients_match_dense_reference(spark, problem):
    result = to_pandas(
        regression.ridge_coefficients(spark, problem.data_dir)
    ).sort_values("position")
    assert list(result.position) == list(range(-1, len(problem.ridge.coefficients)))
    assert list(result.coefficient) == pytest.approx(
        [problem.ridge.intercept, *problem.ridge.coefficients], abs=1e-4
    )
    assert list(result.abs_coefficient) == list(result.coefficient.abs())
    features = to_pandas(
        regression.fit_feature_encoders(spark, problem.data_dir)
    ).sort_values("position")
    assert list(result.feature) == ["intercept", *features.feature]
    ranked = result[1:].sort_values(
        ["coefficient", "position"], ascending=[False, True]
    )
    assert list(ranked.place) == list(range(1, len(result))) and np.isnan(
        result.place.iloc[0]
    )


def test_mllib_on_encoded_vectors_matches_dense_reference(spark, awkward):
    train_df = prepare_model_rows(
        read_table(spark, awkward.data_dir, "labelled_stops")
    ).where("dataset != 'new_year'")
    vectors_df = FeatureEncoder.fit(train_df, LATENESS_FEATURES).to_vectors(train_df)
    # MLlib divides regParam by the label's standard deviation.
    penalty = 0.001 * awkward.train.lateness_minutes.std(ddof=0)
    estimator = LinearRegression(
        labelCol="lateness_minutes",
        regParam=penalty,
        standardization=False,
        solver="normal",
    )
    assert estimator.fit(vectors_df).coefficients.toArray() == pytest.approx(
        awkward.ridge.coefficients, abs=1e-6
    )


def test_ols_minimizes_rmse_despite_collinearity(spark, problem):
    coefs = (
        to_pandas(regression.ols_coefficients(spark, problem.data_dir))
        .sort_values("position")
        .coefficient
    )
    reference_fit = fit_dense_ridge(problem.train, 0)
    spark_fit = reference_fit._replace(
        intercept=coefs.iloc[0], coefficients=coefs.to_numpy()[1:]
    )
    assert spark_fit.rmse(problem.train) == pytest.approx(
        reference_fit.rmse(problem.train), rel=1e-7
    )
    assert spark_fit.residuals(problem.train).mean() == pytest.approx(0, abs=1e-5)


def test_cross_validation_refits_encoders_per_fold(spark, problem):
    result = to_pandas(regression.grid_search_cv(spark, problem.data_dir))
    assert len(result) == 10
    folds = np.array_split(problem.train.index, 5)
    for row in result[result.alpha.isin([0, 0.001, 1])].itertuples():
        fits = [
            fit_dense_ridge(problem.train.drop(fold), row.alpha, row.fit_intercept)
            for fold in folds
        ]
        assert row.train_r2 == pytest.approx(
            np.mean([fit.r2(fit.train) for fit in fits]), abs=1e-6
        )
        if row.model == "ridge":
            validation_scores = [
                fit.r2(problem.train.loc[fold]) for fit, fold in zip(fits, folds)
            ]
            assert row.validation_r2 == pytest.approx(
                np.mean(validation_scores), abs=1e-6
            )
    assert set(result.index[result.is_best]) == set(
        result.groupby("model").validation_r2.idxmax()
    )


def test_backward_elimination_removes_weakest_predictor_each_iteration(spark, awkward):
    remaining = get_predictor_groups(LATENESS_FEATURES)
    removed = ()
    x, inputs = build_design_matrix(awkward.train, awkward.train)
    for row in (
        regression.eliminate_weak_predictors(spark, awkward.data_dir)
        .orderBy("iteration")
        .collect()
    ):
        fit = fit_dense_ridge(awkward.train, 0.001, without=removed)
        strengths = {
            name: (x @ (fit.coefficients * np.isin(inputs, cols))).std()
            for name, cols in remaining.items()
        }
        assert (row.predictors, row.removed) == (
            len(remaining),
            min(strengths, key=strengths.get),
        )
        expected = (
            strengths[row.removed],
            fit.rmse(awkward.train),
            fit.rmse(awkward.test),
        )
        assert (row.strength, row.train_rmse, row.test_rmse) == pytest.approx(
            expected, abs=1e-4
        )
        removed += tuple(remaining.pop(row.removed))
    assert not remaining


def test_extra_predictor_gains_match_dense_reference(spark, awkward):
    part_of_day = (awkward.calls.timetable_time.dt.hour // 3).map(str)
    variant = (" " + awkward.calls.route_variant).fillna("")
    records = awkward.calls.assign(variant_by_time_of_day=part_of_day + variant)
    train = records.loc[awkward.train.index]
    test = records.loc[awkward.test.index]
    occupancy = "capacity_bucket"
    interaction = "variant_by_time_of_day"
    expected = {}
    for name, added in {
        "none": (),
        occupancy: (occupancy,),
        interaction: (interaction,),
        "all": (occupancy, interaction),
    }.items():
        fit = fit_dense_ridge(train, 0.001, onehot=LATENESS_FEATURES.onehot + added)
        scores = [
            fit.r2(train),
            fit.r2(test),
            fit.rmse(test),
            fit.r2(test) - awkward.ridge.r2(test),
        ]
        expected[name] = pytest.approx(scores, abs=1e-5)
    result = regression.extra_predictor_gains(spark, awkward.data_dir).collect()
    assert {name: scores for name, *scores in result} == expected


def test_learning_curve_fits_exported_samples_and_full_training_set(spark, awkward):
    train_df = prepare_model_rows(
        read_table(spark, awkward.data_dir, "labelled_stops")
    ).where("dataset != 'new_year'")
    sampled = to_pandas(nested_samples(train_df, [300, 100, 5000], "row_id"))
    samples = {
        size: awkward.train.loc[ids]
        for size, ids in sampled.groupby("sample_size").row_id
    }
    samples[None] = awkward.train
    result = regression.sample_size_learning_curve(
        spark, awkward.data_dir, [300, 100, 5000]
    ).collect()
    assert {(row.sample_size, row.model) for row in result} == {
        (size, m) for size in samples for m in ("ols", "ridge")
    }
    for row in result:
        fit = fit_dense_ridge(samples[row.sample_size], row.alpha)
        expected = (
            len(fit.train),
            fit.r2(fit.train),
            fit.r2(awkward.test),
            fit.rmse(awkward.test),
        )
        assert (row.records, row.train_r2, row.test_r2, row.test_rmse) == pytest.approx(
            expected, abs=1e-4
        )


def test_saved_model_scores_unseen_levels(spark, problem):
    scored = to_pandas(
        regression.score_new_period(spark, problem.data_dir)
    ).sort_values("row_id")
    assert list(scored.row_id) == list(problem.test.index)
    assert list(scored.residual) == pytest.approx(
        list(problem.ridge.residuals(problem.test)), abs=1e-4
    )
    assert list(scored.actual - scored.predicted) == list(scored.residual)
    assert set(zip(scored.actual_min, scored.actual_max)) == {
        (scored.actual.min(), scored.actual.max())
    }


def test_stream_scoring_includes_unlabelled_records(spark, awkward):
    scored = to_pandas(
        regression.stream_score_records(spark, awkward.data_dir)
    ).set_index("row_id")
    expected = awkward.ridge.residuals(awkward.calls)
    assert scored.index.is_unique and scored.predicted.notna().all()
    assert list(scored.residual[expected.index]) == pytest.approx(
        list(expected), abs=1e-4
    )
    unlabelled = scored.drop(expected.index)
    assert (
        len(unlabelled) > 0
        and unlabelled.actual.isna().all()
        and unlabelled.residual.isna().all()
    )


def test_error_metrics_by_route(spark, awkward):
    records = awkward.calls.assign(
        error=awkward.ridge.residuals(awkward.calls),
        split=np.where(awkward.calls.dataset == "new_year", "test", "train"),
        route=awkward.calls.route.map(repr),
    )
    expected = {}
    for key, group in records.groupby(["split", "route"]):
        actual = group.lateness_minutes
        mse = (group.error**2).mean()
        metrics = [
            len(group),
            actual.mean(),
            actual.std(ddof=0),
            group.error.mean(),
            mse**0.5,
        ]
        expected[key] = pytest.approx(
            [*metrics, 1 - mse / actual.var(ddof=0)], abs=1e-4
        )
    result = regression.regression_error_by_route(spark, awkward.data_dir).collect()
    assert {
        (split, repr(route)): metrics for split, route, *metrics in result
    } == expected


def test_residual_qq_matches_normal_quantiles(spark, awkward):
    result = to_pandas(regression.residual_qq(spark, awkward.data_dir)).sort_values(
        "position"
    )
    n = len(awkward.test)
    probabilities = [
        1 - 0.5 ** (1 / n),
        *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
        0.5 ** (1 / n),
    ]
    assert list(result.position) == list(range(1, n + 1))
    assert list(result.probability) == pytest.approx(probabilities)
    assert list(result.normal_quantile) == pytest.approx(
        list(map(NormalDist().inv_cdf, probabilities))
    )
    assert list(result.residual) == pytest.approx(
        sorted(awkward.ridge.residuals(awkward.test)), abs=1e-4
    )
    (fit_line,) = set(zip(result.slope, result.intercept))
    assert fit_line == pytest.approx(
        np.polyfit(result.normal_quantile, result.residual, 1)
    )


def test_qq_line_is_null_for_single_residual(spark):
    residual_df = create_small_df(spark, [(2.0, 1)], "residual double, row_id int")
    assert to_sorted_rows(diagnostics.qq_normal(residual_df, "row_id")) == [
        (1, 0.5, 0, 2, None, None)
    ]


def test_residual_histogram_density_integrates_to_one(spark, awkward):
    result = to_pandas(
        regression.residual_histogram(spark, awkward.data_dir)
    ).sort_values("bin")
    counts, edges = np.histogram(awkward.ridge.residuals(awkward.test), 30)
    assert list(result.records) == list(counts) and set(result.total) == {
        len(awkward.test)
    }
    assert [*result.bin_low, result.bin_high.iloc[-1]] == pytest.approx(edges, abs=1e-4)
    assert (result.density * (result.bin_high - result.bin_low)).sum() == pytest.approx(
        1
    )


def test_regression_job_writes_outputs_and_preserves_existing_reports(
    spark, awkward, tmp_path
):
    existing_report_dir = tmp_path / "ridge" / "report-1"
    existing_report_dir.mkdir(parents=True)
    (existing_report_dir / "part-0.txt").write_text("an earlier report")
    result = explain(
        spark, table_path(awkward.data_dir, "labelled_stops"), str(tmp_path)
    ).collect()

    split_df = train_test_split(
        prepare_model_rows(read_table(spark, awkward.data_dir, "labelled_stops")),
        "row_id",
    )
    splits = dict(
        list(awkward.calls.groupby(dict(split_df.select("row_id", "split").collect())))
    )
    assert {(row.model, row.split) for row in result} == {
        (m, s) for m in ("ols", "ridge") for s in splits
    }
    for row in result:
        records = splits[row.split]
        reference = fit_dense_ridge(splits["train"], row.alpha, row.fit_intercept)
        assert row.records == len(records)
        assert (row.r2, row.rmse) == pytest.approx(
            (reference.r2(records), reference.rmse(records)), abs=1e-5
        )

    assert read_text_folder(existing_report_dir) == ["an earlier report"]
    report = read_text_folder(tmp_path / "ridge" / "report-2")
    test_row = next(
        row for row in result if (row.model, row.split) == ("ridge", "test")
    )
    model = LinearModel.load(spark, str(tmp_path / "ridge" / "model"))
    coefficients = [float(line.split()[0]) for line in report[4:-2]]
    assert f"R2 {test_row.r2:.4f}, RMSE {test_row.rmse:.4f}" in report[1]
    assert len(coefficients) == model.coefficients().count() and coefficients == sorted(
        coefficients, reverse=True
    )
    assert report[-1] == f"intercept: {model.intercept:.4f}"
    for name, count in {"search": 10, "column_profile": 11, "cardinality": 4}.items():
        assert len(read_csv_folder(tmp_path / name)) == count
    for name in ("ols", "ridge"):
        assert len(pd.read_parquet(tmp_path / name / "residuals")) == test_row.records
        assert (
            len(pd.read_parquet(tmp_path / name / "normal_quantiles"))
            == test_row.records
        )
        assert len(read_csv_folder(tmp_path / name / "residual_density")) == 30


@pytest.mark.parametrize(("alpha", "slope"), [(0, 2), (1, 1)])
def test_fit_matches_hand_computed_solution(spark, alpha, slope):
    df = create_small_df(
        spark, [("a", None, 1, x, 3 + 2 * x) for x in (-1.0, 0.0, 1.0)], TOY_SCHEMA
    )
    predictions = fit_linear(df, TOY_SPEC, alpha).predict(df).orderBy("x").collect()
    assert [row.predicted for row in predictions] == pytest.approx(
        [3 - slope, 3, 3 + slope]
    )


@pytest.mark.parametrize("block_entries", [1000, 2])
def test_fit_raises_convergence_error_at_max_iterations(spark, block_entries):
    df = create_small_df(
        spark, [("ab"[i % 2], None, i, i * i, i % 3) for i in range(9)], TOY_SCHEMA
    )
    with pytest.raises(ConvergenceError, match="No convergence after 2 iterations"):
        fit_linear(df, TOY_SPEC, solver=SolverConfig(block_entries, max_iterations=2))


def test_encoder_handles_reference_unseen_and_null_levels(spark, tmp_path):
    train_rows = [
        ("b", "p", 10, 1.0, 0.0),
        ("a", None, 2, 2.0, 0.0),
        ("c", "p", 1, 3.0, 0.0),
    ]
    FeatureEncoder.fit(create_small_df(spark, train_rows, TOY_SCHEMA), TOY_SPEC).save(
        str(tmp_path)
    )
    df = create_small_df(spark, [*train_rows, ("z", "q", 7, 2.0, 0.0)], TOY_SCHEMA)
    encoded_df = FeatureEncoder.load(spark, str(tmp_path)).transform(df)
    z_score = 1.5**0.5
    assert to_sorted_rows(
        encoded_df.select("kind", "width", "positions", "feature_values")
    ) == [
        ("a", 5, [2, 3, 4], pytest.approx([1, 1, 0])),
        ("b", 5, [0, 3, 4], pytest.approx([1, 2, -z_score])),
        ("c", 5, [1, 3, 4], pytest.approx([1, 0, z_score])),
        ("z", 5, [3, 4], pytest.approx([-1, 0])),
    ]


def test_fit_is_stable_for_weekdays_with_nearly_equal_cosines(spark, tmp_path):
    records = [
        {
            "row_id": i,
            "dataset": "november",
            "calendar_date": date(2024, 11, 20 + i % 2),
            "timetable_time": datetime(2024, 11, 20, 8, i % 7),
            "transit_stop_sequence": 1,
            "seated_capacity": 40,
            "standing_capacity": 20,
            "lateness_minutes": float(i % 2 * 3 + i % 5),
        }
        for i in range(5000)
    ]
    write_table(tmp_path, "labelled_stops", records)
    reference = fit_dense_ridge(load_usable_calls(str(tmp_path)), 0.001)
    model = fit_linear(
        prepare_model_rows(read_table(spark, str(tmp_path), "labelled_stops")),
        LATENESS_FEATURES,
        0.001,
    )
    assert model.numeric_coefficients == pytest.approx(reference.coefficients, abs=1e-5)


@pytest.mark.usefixtures("many_partitions")
def test_distributed_fallback_above_size_limits_gives_same_fit(spark, monkeypatch):
    rng = np.random.default_rng(5)
    data = [
        (
            ["a", "b", None][i % 3],
            "pq"[i % 7 < 2],
            int(rng.integers(3)),
            rng.normal(),
            rng.normal(i % 3),
            i % 2,
        )
        for i in range(80)
    ]
    # Add a first-sorting (reference) level and an ordinal value that occur only in the held-out fold.
    data = create_small_df(
        spark, [*data, ("A", "p", -4, 0.5, 9.0, 0)], f"{TOY_SCHEMA}, fold int"
    ).coalesce(2)
    param_grid = [
        ModelParams(),
        ModelParams(0.1, fit_intercept=False),
        ModelParams(0.01, without=frozenset({"place", "x"})),
    ]

    def fit_and_evaluate(trainer):
        fits = trainer.fit({1}, param_grid)
        scores = [
            (score.r2, score.rmse, score.strength(["kind", "step"]))
            for score in trainer.score(fits, {0})
        ]
        model = trainer.model(fits, param_grid[1])
        return (
            np.array(scores),
            model.predict(data).toArrow(),
            model.coefficient_table().toArrow(),
        )

    expected_scores, *expected_tables = fit_and_evaluate(Trainer(data, TOY_SPEC, [{1}]))
    monkeypatch.setattr(levels, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordinals, "MAX_LISTED_VALUES", 0)
    # With this limit, only the numeric terms among the nine become hubs; categorical levels go through the join.
    monkeypatch.setattr(solver, "MAX_HUBS", 9)
    scores, *tables = fit_and_evaluate(
        Trainer(data, TOY_SPEC, [{0, 1}, {1}], SolverConfig(block_entries=40))
    )
    assert scores == pytest.approx(expected_scores, abs=1e-7)
    for table, expected in zip(tables, expected_tables):
        assert_same_table(table, expected, tolerance=1e-7)


def test_multi_block_fit_converges_quickly_and_uses_shuffled_hash_join(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(7)
    data = [
        (
            f"k{i % 7}",
            f"p{i % 300}",
            i % 7 + i % 2,
            rng.normal(i % 7),
            rng.normal(i % 7),
        )
        for i in range(900)
    ]
    data = create_small_df(spark, data, TOY_SCHEMA).coalesce(2)
    expected = fit_linear(data, TOY_SPEC, 0.05)

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(solver, "materialize", explain_and_materialize)
    model = fit_linear(data, TOY_SPEC, 0.05, solver=SolverConfig(block_entries=1600))
    iteration_plans = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "LeftAnti" in plan
    ]
    assert all("ShuffledHashJoin" in plan for plan in iteration_plans)
    assert 1 < len(iteration_plans) <= 12
    assert_same_table(model.coefficients(), expected.coefficients(), tolerance=1e-6)


@pytest.mark.usefixtures("many_partitions")
def test_high_cardinality_ordinal_ranking_is_materialized_and_saved(spark, tmp_path):
    ranks = range(ordinals.MAX_LISTED_VALUES + 1)
    train_rows = [
        ("a", "p", rank * rank - 50, rank % 2, 3 + rank / 100) for rank in ranks
    ]
    fit_linear(
        create_small_df(spark, train_rows + train_rows[:1] * 4000, TOY_SCHEMA), TOY_SPEC
    ).save(str(tmp_path))
    model = LinearModel.load(spark, str(tmp_path))
    assert isinstance(model.encoder.ranking, ordinals.MaterializedRanking)
    unseen_row = ("a", "p", -48, 0.0, 2.99)
    scored = to_pandas(
        model.predict(create_small_df(spark, [*train_rows, unseen_row], TOY_SCHEMA))
    )
    assert len(scored) == len(train_rows) + 1 and list(
        scored.predicted
    ) == pytest.approx(list(scored.y), abs=1e-6)

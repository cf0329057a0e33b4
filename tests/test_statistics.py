"""Test distributions, correlations and sketches against NumPy, pandas and hand-computed results."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import to_sorted_rows, run_sql
from timepoint.operators import correlation, distributions, quantiles
from timepoint.plans import exploration, exploration_sql, quality
from timepoint.plans.shared_sql import RECORDS
from timepoint.workspace import create_small_df


def column(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("per_task", [0, quantiles.MAX_VALUES_PER_TASK])
def test_describe_interpolates_and_skips_missing_values(spark, monkeypatch, per_task):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", per_task)
    rows = [
        (1.0, date(1970, 1, 2), 7),
        (2.0, None, None),
        (3.0, None, None),
        (4.0, None, None),
        (math.nan, None, None),
    ]
    df = create_small_df(spark, rows, "x double, day date, once int")
    assert to_sorted_rows(distributions.describe(df, df.columns)) == [
        ("day", 1, 86400, None, 86400, 86400, 86400, 86400, 86400),
        ("once", 1, 7, None, 7, 7, 7, 7, 7),
        ("x", 4, 2.5, pytest.approx(math.sqrt(5 / 3)), 1, 1.75, 2.5, 3.25, 4),
    ]


def test_stddev_and_correlation_are_numerically_stable_for_large_ids(spark):
    df = create_small_df(
        spark, [(10**15 + i, float(i * i)) for i in range(5)], "id bigint, y double"
    )
    assert distributions.describe(df, ["id"]).first().sd == pytest.approx(
        np.arange(5).std(ddof=1)
    )
    corr = {
        (a, b): value for a, b, value in correlation.correlation_matrix(df).collect()
    }
    assert (
        corr["id", "y"]
        == corr["y", "id"]
        == pytest.approx(np.corrcoef(np.arange(5), np.arange(5) ** 2)[0, 1])
    )


def test_coarse_columns_and_incomplete_rows_leave_correlations_unchanged(spark):
    rng = np.random.default_rng(3)
    values = np.column_stack(
        [rng.normal(size=200), rng.integers(3, size=200), rng.integers(2, size=200)]
    ).cumsum(1)
    rows = [*values.tolist(), (None, 1.0, 1.0), (1.0, math.nan, 1.0), (1.0, 1.0, None)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    for coarse_columns in ((), ("b",), ("a", "c"), ("a", "b", "c")):
        actual = [
            r
            for _, _, r in to_sorted_rows(
                correlation.correlation_matrix(df, coarse=coarse_columns)
            )
        ]
        assert actual == pytest.approx(np.corrcoef(values.T).ravel())


def test_last_histogram_bin_includes_maximum(spark):
    actual = to_sorted_rows(
        distributions.histogram(
            column(spark, [0.0, 1.0, 2.0, 3.0, 4.0, None]), "x", bins=2
        )
    )
    assert actual == [(1, 0, 2, 2, 5, 0.2), (2, 2, 4, 3, 5, 0.3)]


def test_constant_column_has_widened_histogram_range_and_empty_density(spark):
    constant_df = column(spark, [3.0, 3.0])
    assert to_sorted_rows(distributions.histogram(constant_df, "x", bins=2)) == [
        (1, 2.5, 3, 0, 2, 0),
        (2, 3, 3.5, 2, 2, 2),
    ]
    assert distributions.kernel_density(constant_df, "x").isEmpty()


def test_constant_column_has_null_correlations(spark):
    df = create_small_df(
        spark,
        [(0.1, float(i), float(-i)) for i in range(7)],
        "flat double, up double, down double",
    )
    corr = {
        (a, b): value for a, b, value in correlation.correlation_matrix(df).collect()
    }
    assert (corr["flat", "flat"], corr["flat", "up"], corr["up", "down"]) == (
        None,
        None,
        pytest.approx(-1),
    )
    screened_df = correlation.screen_predictors(
        df.withColumn("y", df.up), ["flat", "up", "down"], "y"
    )
    expected = [
        ("down", 1, True, None),
        ("flat", 3, False, None),
        ("up", 2, False, "down"),
    ]
    assert to_sorted_rows(screened_df.drop("label_r")) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_screening_drops_collinear_predictors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    corr = {
        (a, b): value
        for a, b, value in to_sorted_rows(
            run_sql(exploration_sql.CORRELATIONS, data_dir)
        )
    }
    rows = (
        exploration.screen_collinear_predictors(spark, data_dir)
        .orderBy("position")
        .collect()
    )
    assert [row.label_r for row in rows] == pytest.approx(
        [corr[row.variable, "lateness_minutes"] for row in rows]
    )
    assert len(rows) == 15 and rows == sorted(
        rows, key=lambda row: (-round(abs(row.label_r), 6), row.variable)
    )
    for index, row in enumerate(rows):
        selected = [other.variable for other in rows[:index] if other.kept]
        collinear = [name for name in selected if abs(corr[row.variable, name]) >= 0.8]
        assert (row.kept, row.blocked_by) == (
            not collinear,
            collinear[0] if collinear else None,
        )


def test_bootstrap_matches_row_level_resampling(spark):
    rng = np.random.default_rng(3)
    skewed = rng.choice([0.0, 1.0, 60.0], 40, p=[0.6, 0.3, 0.1])
    rows = [*(("skewed", value) for value in skewed), *[(None, 7.0)] * 3]
    df = create_small_df(spark, rows, "name string, x double")
    actual = to_sorted_rows(
        distributions.bootstrap_mean_interval(df, ["name"], "x", resamples=20_000)
    )
    low, high = np.quantile(
        rng.choice(skewed, (20_000, 40)).mean(axis=1), [0.025, 0.975]
    )
    assert actual == [
        (
            "skewed",
            40,
            skewed.mean(),
            pytest.approx(low, abs=0.2),
            pytest.approx(high, abs=0.2),
        ),
        (None, 3, 7, 7, 7),
    ]
    repartitioned_result = distributions.bootstrap_mean_interval(
        df.repartition(5), ["name"], "x", resamples=20_000
    )
    assert to_sorted_rows(repartitioned_result) == actual


def test_bootstrap_approximates_normal_interval_for_large_samples(spark, sample_dir):
    normal_intervals = to_sorted_rows(
        run_sql(exploration_sql.WEEKDAY_PROFILE, sample_dir)
    )
    actual = to_sorted_rows(exploration.weekday_bootstrap_interval(spark, sample_dir))
    for (day, record_count, mean, stddev, *bounds), row in zip(
        normal_intervals, actual, strict=True
    ):
        assert row[:3] == (day, record_count, pytest.approx(mean))
        assert row[3:] == pytest.approx(
            bounds, abs=0.6 * stddev / math.sqrt(record_count)
        )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinality_is_close_to_exact_distinct_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = " UNION ALL ".join(
        f"SELECT dataset, '{name}', count({name}), count(DISTINCT {name}) FROM {RECORDS} GROUP BY ROLLUP (dataset)"
        for name in quality.IDENTIFIER_COLUMNS
    )
    expected = [
        (*key, pytest.approx(n_distinct, rel=0.05, abs=2))
        for *key, n_distinct in to_sorted_rows(run_sql(exact_sql, data_dir))
    ]
    assert to_sorted_rows(quality.approx_cardinality(spark, data_dir)) == expected

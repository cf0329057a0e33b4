"""Tests for the physical plan properties that the library's scalability depends on."""

import re

import pytest

from timepoint.plans import exploration, forecasts, preparation, routes, series
from timepoint.regression import levels
from timepoint.regression.features import LATENESS_FEATURES, prepare_model_rows
from timepoint.regression.training import fit_linear
from timepoint.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that renders a DataFrame's physical plan as text.

    Adaptive query execution is disabled so that the plan is final before the query runs.
    """

    def explain(df):
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        try:
            df.select("*").explain()
        finally:
            for key in conf_overrides:
                spark.conf.unset(key)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (preparation.prepare_stop_records, 1, 0),
        (preparation.train_test_folds, 1, 0),
        (exploration.time_of_day_profile, 1, 1),
        (routes.delay_growth_between_stops, 1, 2),
        (routes.service_frequency, 1, 2),
        (routes.approx_route_quantiles, 1, 2),
        (routes.variant_hour_interaction, 1, 3),
        (series.series_filled_slots, 1, 2),
        (series.series_segments, 1, 2),
        (series.parse_series_text, 1, 0),
        (series.training_windows, 1, 1),
        (forecasts.rolling_backtest, 1, 2),
        (forecasts.forecast_mase_by_item, 2, 2),
    ],
)
def test_queries_limit_scans_and_shuffles_and_avoid_python_udfs(
    spark, sample_dir, plan_of, query, scans, shuffles
):
    lines = [
        line
        for line in plan_of(query(spark, sample_dir)).splitlines()
        if "ReusedExchange" not in line
    ]
    plan = "\n".join(lines)
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|rangepartitioning", plan)


def test_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(exploration.time_of_day_profile(spark, sample_dir))
    assert (
        "ReadSchema: struct<calendar_date:date,timetable_time:string,actual_time:string>"
        in plan
    )
    assert "IsNotNull(calendar_date)" in plan.partition("PushedFilters")[2]


@pytest.mark.usefixtures("many_partitions")
def test_only_levels_within_size_threshold_are_broadcast(
    spark, sample_dir, plan_of, monkeypatch
):
    df = prepare_model_rows(read_table(spark, sample_dir, "labelled_stops"))
    model = fit_linear(df, LATENESS_FEATURES, 0.1)
    assert plan_of(model.predict(df)).count("BroadcastHashJoin") == 4
    monkeypatch.setattr(levels, "BROADCAST_BYTES", max(model.levels.sizes) - 1)
    plan = plan_of(model.predict(df))
    # Both sides of the shuffle join are first broadcast-joined to the bounded hot-key table to compute their salts.
    assert (
        sorted(re.findall(r"BroadcastHashJoin .*\], \[(_term|_hot)", plan))
        == ["_hot"] * 2 + ["_term"] * 3
    )
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (5, 1)
    assert re.search("SortMergeJoin .*_salt", plan)

"""Tests that distributed row numbers, running totals and order statistics match an in-memory sort."""

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from timepoint.operators import ranking
from timepoint.operators.columns import frequency_table
from timepoint.operators.quantiles import grouped_quantiles, time_quantile
from timepoint.workspace import create_small_df


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "z", ""]), key)
        for key in rng.sample(range(10_000), 700)
    ]
    df = create_small_df(spark, rows, "item string, key int")
    result = (
        ranking.with_group_position(df, "item", [F.desc("key")], "within")
        .orderBy("position")
        .collect()
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    items = [item for item, _ in sorted_rows]
    assert result == [
        (*row, i + 1, i - items.index(row[0]) + 1) for i, row in enumerate(sorted_rows)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_grouped_quantiles_match_numpy_across_partitions(spark):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.normal(size=2000).round(2),
        None: rng.normal(size=30),
        "single": np.array([4.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts = frequency_table(
        create_small_df(spark, rows, "name string, value double"), "name", "value"
    )
    levels = {"least": 0, "low": 0.1, "middle": 0.5, "most": 1}
    result = {
        name: quantiles
        for name, *quantiles in grouped_quantiles(
            counts, ["name"], "value", levels
        ).collect()
    }
    assert result == {
        name: pytest.approx(np.quantile(values, [*levels.values()]))
        for name, values in groups.items()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-5000, 5000), max_size=60)
)
def test_order_statistics_match_sorted_values(spark, values):
    df = create_small_df(
        spark, [(value,) for value in [*values, *values[:5], None]], "x bigint"
    )
    ordered = sorted([*values, *values[:5]])
    count, result = ranking.order_statistics(
        df, "x", lambda n: [0, 1, n // 3, n // 2, n, n + 1]
    )
    assert count == len(ordered)
    assert result == {
        rank: ordered[rank - 1]
        for rank in (1, count // 3, count // 2, count)
        if 1 <= rank <= count
    }


def test_order_statistics_converge_on_clustered_values(spark):
    values = [*range(10_000), *(2**power for power in range(14, 63)), -(2**63)]
    df = create_small_df(spark, [(value,) for value in values], "x bigint")
    assert ranking.order_statistics(df, "x", lambda n: [2, 5002, 5003])[1] == {
        2: 0,
        5002: 5000,
        5003: 5001,
    }


def test_time_quantile_is_interpolated(spark):
    starts_df = create_small_df(
        spark, [(datetime(2024, 1, day),) for day in range(1, 6)], "start timestamp_ntz"
    )
    assert time_quantile(starts_df, "start", 0.8) == datetime(2024, 1, 4, 4, 48)
    assert time_quantile(starts_df.limit(0), "start") is None

"""Test time series construction and window generation on small, hand-computed cases."""

from datetime import datetime, timedelta

import pytest

from tests.support import make_dataframe, to_sorted_rows, run_sql
from timepoint.operators import series, windows
from timepoint.plans.shared_sql import observations
from timepoint.sources.tables import read_table
from timepoint.workspace import create_small_df

EIGHT_AM = datetime(2024, 1, 5, 8)


def resample_to_slots(spark, values_by_minute, minutes=15):
    rows = [
        (item, EIGHT_AM + timedelta(minutes=minute), float(value))
        for item, minute, value in values_by_minute
    ]
    df = create_small_df(
        spark,
        rows,
        "item_id string, timetable_time timestamp_ntz, lateness_minutes double",
    )
    return series.resample_mean(df, minutes)


def packed(spark, *rows):
    defaults = {
        "item_id": "a",
        "start": str(EIGHT_AM),
        "freq": "15min",
        "target": [0.0],
    }
    return make_dataframe(spark, "packed_series", [defaults | row for row in rows])


@pytest.mark.parametrize(
    ("minutes", "target"), [(15, [3, 6, 6, 6, -1]), (30, [4, 4, -1])]
)
def test_slots_are_averaged_and_gaps_are_forward_filled(spark, minutes, target):
    slots_df = resample_to_slots(
        spark, [("a", 3, 2), ("a", 14, 4), ("a", 15, 6), ("a", 61, -1)], minutes
    )
    packed_df = series.pack_series(slots_df, minutes).select("start", "freq", "target")
    assert to_sorted_rows(packed_df) == [
        ("2024-01-05 08:00:00", f"{minutes}min", target)
    ]
    assert [
        row.value
        for row in series.fill_gaps(slots_df, minutes).orderBy("slot").collect()
    ] == target


def test_min_observations_counts_slots_not_records(spark):
    clustered = [("crowded", 15 * min(i, 8), 1) for i in range(12)]
    spread = [("spread", 15 * i, 1) for i in range(10)]
    assert {
        row.item_id
        for row in series.filter_min_observations(
            resample_to_slots(spark, clustered + spread)
        ).collect()
    } == {"spread"}


def test_gap_equal_to_max_gap_is_filled(spark):
    slots_df = resample_to_slots(spark, [("a", 0, 1), ("a", 45, 2), ("a", 105, 3)])
    segments_df = series.pack_series(slots_df, max_gap_minutes=45).select(
        "segment", "observed_slots", "target"
    )
    assert to_sorted_rows(segments_df) == [(1, 2, [1, 1, 1, 2]), (2, 1, [3])]
    assert series.fill_gaps(slots_df, max_gap_minutes=45).count() == 5


def test_multi_month_gap_is_fully_forward_filled(spark):
    filled_df = series.fill_gaps(
        resample_to_slots(spark, [("a", 0, 1), ("a", 15 * 8193, 2)])
    ).select("slot", "value")
    assert to_sorted_rows(filled_df) == [
        (EIGHT_AM + timedelta(minutes=15 * slot), 1 + (slot == 8193))
        for slot in range(8194)
    ]


def test_series_match_pandas_resampling(spark, awkward_dir):
    records = run_sql(
        f"SELECT * FROM {observations('labelled_stops')}", awkward_dir
    ).to_pandas()
    expected = {
        item: pytest.approx(
            list(
                group.set_index("timetable_time")
                .lateness_minutes.resample("15min")
                .mean()
                .ffill()
            )
        )
        for item, group in records.groupby("item_id")
    }
    slots_df = series.resample_mean(
        series.series_observations(read_table(spark, awkward_dir, "labelled_stops"))
    )
    assert (
        dict(series.pack_series(slots_df).select("item_id", "target").collect())
        == expected
    )


def test_first_per_item_prefers_lowest_row_id_then_earliest_start(spark):
    early = {"start": "2024-01-01 00:00:00", "target": [1.0]}
    late = {"target": [2.0]}
    assert windows.first_per_item(
        packed(spark, early | {"row_id": 2}, late | {"row_id": 1})
    ).first().target == [2]
    assert windows.first_per_item(packed(spark, late, early)).first().target == [1]


@pytest.mark.parametrize(
    ("days", "tested"),
    [([1, 2, 3, 4, 5], 1), ([1, 2, 3, 4, 5, 6], 1), ([1, 2, 3, 5, 5], 0)],
)
def test_series_starting_on_or_before_cutoff_are_in_train_split(spark, days, tested):
    split_df = windows.split_by_start(
        packed(spark, *({"start": f"2024-01-0{day} 00:00:00"} for day in days))
    )
    expected = ["train"] * (len(days) - tested) + ["test"] * tested
    assert [row.split for row in split_df.orderBy("start").collect()] == expected


def test_training_windows_with_stride(spark):
    windows_df = windows.training_windows(
        packed(spark, {"target": [1.0, 2, 3, 4, 5, 6, 7]}), 3, 2, min_past=2, stride=3
    )
    assert to_sorted_rows(windows_df) == [
        ("a", 2, [1, 2], [3, 4], "15min"),
        ("a", 5, [3, 4, 5], [6, 7], "15min"),
    ]


@pytest.mark.parametrize(
    ("offset", "rolls", "origins"),
    [
        (None, 1, [7]),
        (None, 3, [1, 4, 7]),
        (-7, 3, [3, 6]),
        (2, 2, [2, 5]),
        (-10, 2, []),
    ],
)
def test_backtest_origins(spark, offset, rolls, origins):
    values = [float(i) for i in range(10)]
    windows_df = windows.backtest_windows(
        packed(spark, {"target": values}), horizon=3, offset=offset, rolls=rolls
    )
    assert to_sorted_rows(windows_df) == [
        (
            "a",
            roll,
            EIGHT_AM + timedelta(minutes=15 * origin),
            values[:origin],
            values[origin : origin + 3],
            "15min",
        )
        for roll, origin in enumerate(origins)
    ]

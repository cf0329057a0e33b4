"""Tests for pairing consecutive stops in long, skewed and malformed trips. All records are synthetic."""

import random
from datetime import date

from tests.support import (
    assert_same_table,
    measure_max_shuffle_rows,
    run_sql,
    write_table,
)
from timepoint.plans import routes, routes_sql


def make_stop_record(trip, sequence, stop, late=0, service_date=date(2024, 11, 18)):
    stop_fields = {
        "vehicletrip": trip,
        "transit_stop_sequence": sequence,
        "transit_stop": stop,
    }
    return stop_fields | {
        "calendar_date": service_date,
        "timetable_time": "08:05",
        "actual_time": f"08:{5 + late:02d}",
    }


def test_delay_growth_shuffles_far_fewer_rows_than_stop_records(spark, tmp_path):
    rows = [
        make_stop_record(f"t{trip}", stop, stop)
        for trip in range(20)
        for stop in range(40)
    ]
    skewed_rows = [make_stop_record("t0", i % 40, 100 + i, late=1) for i in range(2000)]
    write_table(tmp_path, "stop_records", rows + skewed_rows)
    growth_df = routes.delay_growth_between_stops(spark, str(tmp_path))
    assert measure_max_shuffle_rows(growth_df) <= len(rows) / 4
    assert sorted(growth_df.collect()) == [
        (stop, stop + 1, 20, 0, 0, 0) for stop in range(39)
    ]


def test_delay_growth_handles_gaps_duplicates_nulls_and_extreme_sequence_numbers(
    spark, tmp_path
):
    choice = random.Random(0).choice
    sequences = [None, *range(-20, 40), -(2**31), 1 - 2**31, 2**31 - 2, 2**31 - 1]
    trips = [None, "", "a", " A ", "b", "c"]
    dates = [None, date(2024, 11, 18), date(2024, 11, 19)]
    rows = [
        make_stop_record(
            choice(trips),
            choice(sequences),
            choice([None, *range(-3, 9)]),
            choice(range(-2, 3)),
            choice(dates),
        )
        for _ in range(2000)
    ]
    write_table(tmp_path, "stop_records", rows + rows[:200])
    expected = run_sql(routes_sql.DELAY_GROWTH, str(tmp_path))
    assert_same_table(routes.delay_growth_between_stops(spark, str(tmp_path)), expected)

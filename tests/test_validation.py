"""Test that duplicate stop records are detected exactly, without shuffling unique records. All data is synthetic."""

from datetime import date

import pytest

from tests.support import (
    assert_same_table,
    make_dataframe,
    measure_max_shuffle_rows,
    to_sorted_rows,
    run_sql,
    write_table,
)
from timepoint.functions.bloom import MAX_BITS_CONFIG_KEY
from timepoint.operators.validation import failing_records
from timepoint.plans import quality, quality_sql
from timepoint.sources.tables import read_table
from timepoint.workspace import session_settings

VALID_RECORD = {
    "calendar_date": date(2024, 11, 18),
    "timetable_time": "08:00",
    "actual_time": "08:01",
    "dataset": "d",
}


@pytest.fixture
def failing(spark, tmp_path):
    """Provide a function that writes stop records and returns those that fail validation."""

    def get_failing_records(rows, weeks=()):
        write_table(tmp_path, "stop_records", rows)
        raw_df = read_table(spark, str(tmp_path), "stop_records")
        return failing_records(raw_df, make_dataframe(spark, "collection_weeks", weeks))

    return get_failing_records


@pytest.mark.usefixtures("many_partitions")
def test_unique_records_are_not_shuffled_in_full(failing):
    rows = [
        VALID_RECORD | {"transit_stop": stop, "actual_time": None}
        for stop in range(5000)
    ]
    assert 20 <= measure_max_shuffle_rows(failing(rows + rows[:20] * 100)) < 100


def test_duplicates_are_detected_by_value_not_by_hash(failing):
    # Hashing skips nulls, so these two rows collide.
    rows = [VALID_RECORD | {"route": "x"}, VALID_RECORD | {"route_variant": "x"}]
    rows += [
        VALID_RECORD | {"route": "zero", "latitude": value} for value in (0.0, -0.0)
    ]
    rows += [
        VALID_RECORD | {"route": "nan", "latitude": value}
        for value in (float("nan"), -float("nan"))
    ]
    rows += [{}] * 3
    null_row_violations = ["no_date", "no_actual_time", "bad_timetable_time"]
    assert to_sorted_rows(failing(rows).select("route", "copies", "broken_rules")) == [
        ("nan", 1, ["repeated"]),
        ("zero", 1, ["repeated"]),
        (None, 1, null_row_violations),
        (None, 2, [*null_row_violations, "repeated"]),
    ]


def test_duplicate_collection_week_does_not_duplicate_records(failing):
    week = {
        "dataset": "d",
        "first_date": date(2024, 11, 18),
        "last_date": date(2024, 11, 24),
    }
    rows = [VALID_RECORD, VALID_RECORD | {"calendar_date": date(2024, 12, 1)}]
    assert (
        failing(rows, [week, week]).select("broken_rules", "copies").collect()
        == [(["outside_week"], 1)] * 2
    )


def test_saturated_bloom_filter_does_not_change_counts(spark, awkward_dir):
    with session_settings(spark, {MAX_BITS_CONFIG_KEY: "64"}):
        summary_df = quality.validate_stop_records(spark, awkward_dir)
    assert_same_table(summary_df, run_sql(quality_sql.RULE_FAILURES, awkward_dir))

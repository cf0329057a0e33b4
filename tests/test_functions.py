"""Edge-case tests for column expressions. The malformed clock times, numbers and lists are synthetic."""

import math
from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from timepoint.functions import arrays, lateness, text, times, weighted
from timepoint.operators.normal_quantiles import with_normal_quantile
from timepoint.workspace import create_small_df

NAN = float("nan")
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over a list of values loaded as column ``x``."""

    def evaluate_expression(expression, values, data_type):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_clean_text_trims_only_ascii_spaces(evaluate):
    result = evaluate(
        text.clean_text("x"), ["  ÅBY ", "K1\t", "K1\xa0", " ", None], "string"
    )
    assert result == ["åby", "k1\t", "k1\xa0", "", None]


def test_series_key_is_null_when_any_part_is_null(evaluate):
    result = evaluate(
        text.series_key([F.lit("900-1"), "x"]), ["hub", "", None], "string"
    )
    assert result == ["900-1_hub", "900-1_", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_combine_date_clock_requires_strict_hh_mm_format(spark, evaluate, ansi):
    clock_times = [
        "02:30",
        " 23:59 ",
        "7:05",
        "24:05",
        "07:60",
        "07:05:30",
        "07:05\n",
        "",
        None,
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        result = evaluate(
            times.combine_date_clock(F.lit(date(2024, 3, 10)), "x"),
            clock_times,
            "string",
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert result == [DST_GAP_TIME, datetime(2024, 3, 10, 23, 59)] + [None] * 7


def test_parse_clock_accepts_every_minute_and_rejects_malformed_input(evaluate):
    valid_times = [
        f"{hour:02d}:{minute:02d}" for hour in range(24) for minute in range(60)
    ]
    malformed_times = [
        "0705",
        "07:5",
        "07: 5",
        "+7:05",
        "07:-5",
        "07::05",
        "\t07:05",
        "07:05\xa0",
        "०७:०५",
        "--:--",
    ]
    assert evaluate(
        times.parse_clock("x"), valid_times + malformed_times, "string"
    ) == [*range(1440), *[None] * 10]


def test_timestamp_string_and_epoch_conversions_ignore_time_zone(evaluate):
    timestamps = [DST_GAP_TIME, datetime(1969, 12, 31, 23, 59, 1), None]
    assert (
        evaluate(times.format_time("x"), timestamps, "timestamp_ntz")[0]
        == "2024-03-10 02:30:00"
    )
    assert (
        evaluate(times.parse_time(times.format_time("x")), timestamps, "timestamp_ntz")
        == timestamps
    )
    epoch_seconds = [
        ts and (ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps
    ]
    assert (
        evaluate(times.wall_clock_epoch_seconds("x"), timestamps, "timestamp_ntz")
        == epoch_seconds
    )


@pytest.mark.parametrize(("wrap", "expected"), [(False, [-1435, 1]), (True, [5, 1])])
def test_delay_wraps_around_midnight_only_when_enabled(evaluate, wrap, expected):
    delay = lateness.delay_minutes(times.parse_clock("x"), F.lit(23 * 60 + 58), wrap)
    assert evaluate(delay, ["00:03", "23:59"], "string") == expected


def test_twelve_hour_delay_wraps_to_negative(evaluate):
    assert evaluate(
        lateness.wrap_delay_minutes("x"), [719, 720, -720, -721], "int"
    ) == [719, -720, -720, 719]


def test_clamp_caps_delays_and_returns_null_for_null_or_nan(evaluate):
    result = evaluate(
        lateness.clamp("x"), [-61.0, -60.0, 60.0, 61.0, None, NAN], "double"
    )
    assert result == [-60, -60, 60, 60, None, None]


def test_bucket_upper_bounds_are_inclusive(evaluate):
    result = evaluate(
        lateness.bucketize("x"),
        [-1.0, 1.0, 5.0, 15.0, 30.0, 31.0, None, NAN, -0.5],
        "double",
    )
    assert result == [*lateness.ALL_BUCKETS, "Unknown", "On Time"]
    with pytest.raises(ValueError):
        lateness.bucketize("x", edges=[0], labels=["only one"])


@pytest.mark.parametrize(
    ("start", "days", "flags"),
    [("sun", [5, 6, 0], [1, 1, 0]), ("mon", [4, 5, 6], [0, 1, 1])],
)
def test_weekend_flag_depends_on_week_start(evaluate, start, days, flags):
    friday_to_sunday = [date(2024, 1, 5), date(2024, 1, 6), date(2024, 1, 7), None]
    assert evaluate(times.day_of_week("x", start), friday_to_sunday, "date") == [
        *days,
        None,
    ]
    assert evaluate(
        times.weekend_flag(times.day_of_week("x", start)), friday_to_sunday, "date"
    ) == [*flags, 0]
    assert evaluate(times.day_name("x"), friday_to_sunday, "date") == [
        "Friday",
        "Saturday",
        "Sunday",
        None,
    ]


def test_time_of_day_features(evaluate):
    clock_times = [(0, 14, 59), (0, 15, 0), (15, 0, 0), (18, 0, 0), (23, 59, 59)]
    timestamps = [datetime(2024, 1, 5, *clock_time) for clock_time in clock_times]
    cases = [
        (times.seconds_since_midnight("x"), [899, 900, 54000, 64800, 86399]),
        (times.time_of_day_bin("x"), [0, 1, 60, 72, 95]),
        (
            times.bin_label(times.time_of_day_bin("x")),
            ["00:00", "00:15", "15:00", "18:00", "23:45"],
        ),
        (times.fractional_hour("x"), [14 / 60, 0.25, 15, 18, 23 + 59 / 60]),
        (times.peak_flag("x"), [False, False, True, False, False]),
    ]
    for expression, expected in cases:
        assert evaluate(expression, [*timestamps, None], "timestamp_ntz") == [
            *expected,
            None,
        ]


def test_cyclical_encode_defaults_to_five_decimal_pi(evaluate):
    assert evaluate(times.cyclical_encode("x", 24)[0], [12], "int") == pytest.approx(
        [math.sin(3.14159)]
    )
    assert evaluate(
        times.cyclical_encode("x", 24, math.pi)[0], [12], "int"
    ) == pytest.approx([0], abs=1e-12)


def test_parse_decimal_returns_null_on_overflow_or_malformed_input(evaluate):
    result = evaluate(
        text.parse_decimal("x"),
        [" -1.5e2 ", "1e308", "1e999", "-1e999", "NaN", "1d"],
        "string",
    )
    assert result == [-150, 1e308, None, None, None, None]


def test_parse_number_list_returns_null_for_malformed_input(evaluate):
    texts = [
        "[]",
        " [ 1 ,-2.5e1] ",
        "[1, 2",
        "[1; 2]",
        "[1, nan]",
        "[1,]",
        "[1d]",
        None,
    ]
    assert (
        evaluate(text.parse_number_list("x"), texts, "string")
        == [[], [1.0, -25.0]] + [None] * 6
    )


def test_parse_number_list_validates_entire_list_when_reading_tail(evaluate):
    texts = ["[1, 2, 3 ]", "[4]", "[]", "[nan, 2, 3]", "1, 2, 3]"]
    assert evaluate(text.parse_number_list("x", last=2), texts, "string") == [
        [2, 3],
        [4],
        [],
        None,
        None,
    ]


@pytest.mark.parametrize("last", [None, 2])
def test_parse_number_list_returns_null_when_any_element_overflows(evaluate, last):
    texts = ["[1e999]", "[-1E999, 2, 3]", f"[{'9' * 309}, 2, 3]", "[1e308, 1e-999]"]
    assert evaluate(text.parse_number_list("x", last), texts, "string") == [
        None,
        None,
        None,
        [1e308, 0],
    ]


def test_long_number_lists_round_trip_through_text(evaluate):
    values = [1 / 3, -1e-7, 2e21, 0.0] * 20_000
    assert evaluate(
        text.parse_number_list(text.format_number_list("x")),
        [values, []],
        "array<double>",
    ) == [values, []]


def test_array_helpers_accept_short_arrays(evaluate):
    inputs = [[1.0, 2.0, 4.0, 7.0], [5.0], []]
    assert evaluate(arrays.tail("x", 2), inputs, "array<double>") == [[4, 7], [5], []]
    assert evaluate(arrays.last_value("x"), inputs, "array<double>") == [7, 5, None]
    assert evaluate(arrays.array_mean("x"), inputs, "array<double>") == [3.5, 5, None]
    assert evaluate(arrays.mean_absolute_change("x", 2), inputs, "array<double>") == [
        4,
        None,
        None,
    ]
    assert evaluate(arrays.sorted_quantile("x", 0.25), inputs, "array<double>") == [
        1.75,
        5,
        None,
    ]


def test_run_length_expansion_forward_fills_as_array_and_text(evaluate):
    positions = [[], [7], [-1, 0, 3]]
    run_lengths = arrays.run_lengths("x")
    assert evaluate(
        arrays.repeat_elements("x", run_lengths), positions, "array<int>"
    ) == [[], [7], [-1, 0, 0, 0, 3]]
    assert evaluate(
        text.format_run_length_list("x", run_lengths), positions, "array<int>"
    ) == ["[]", "[7]", "[-1, 0, 0, 0, 3]"]


def test_normal_quantile_has_double_precision(spark):
    def compute_quantiles(values):
        df = create_small_df(spark, [(value,) for value in values], "x double")
        return [row.normal_quantile for row in with_normal_quantile(df, "x").collect()]

    probabilities = [
        *np.logspace(-300, -1, 200).tolist(),
        *np.linspace(0.001, 0.999, 200).tolist(),
        0.5,
        1 - 1e-13,
    ]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert compute_quantiles(probabilities) == pytest.approx(expected, rel=1e-14)
    assert compute_quantiles([0.0, 1.0, None]) == [None] * 3


def test_weighted_aggregates_match_aggregates_of_expanded_rows(spark):
    counts_df = create_small_df(
        spark,
        [(1.0, 0.1, 3), (4.0, 0.1, 1), (9.0, 0.1, 2)],
        "x double, flat double, records bigint",
    )
    expanded_values = np.array([1, 1, 1, 4, 9, 9])
    result = counts_df.agg(
        weighted.mean("x"),
        weighted.weighted_stddev("x"),
        weighted.quantile("x", 0.5),
        weighted.share(F.col("x") > 1),
    )
    assert tuple(result.first()) == pytest.approx(
        (
            expanded_values.mean(),
            expanded_values.std(ddof=1),
            np.median(expanded_values),
            0.5,
        )
    )
    assert counts_df.agg(weighted.weighted_stddev("flat")).first()[0] == 0

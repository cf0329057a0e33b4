"""Hand-computed edge cases for each business rule: ties, thresholds, gaps and nulls."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from tests.support import to_sorted_rows, write_table
from timepoint.operators.columns import lowercase_names
from timepoint.plans import forecasts, preparation, quality, routes, series

MONDAY = date(2024, 11, 18)
LOAD_SHARES = {"low": 0.25, "busy": 0.84, "full": 0.85}
LOAD_SHARE_ROWS = [
    {"capacity_bucket": name, "load_share": share}
    for name, share in LOAD_SHARES.items()
]


def day(offset):
    return MONDAY + timedelta(offset)


def call(late, **fields):
    return {
        "route": "r",
        "calendar_date": MONDAY,
        "dataset": "d",
        "lateness_minutes": late,
    } | fields


def record(due="08:00", came="08:00", **fields):
    defaults = {
        "route": "r",
        "direction": "in",
        "transit_stop": 1,
        "vehicletrip": "t",
        "depot": "north",
    }
    return (
        defaults
        | {
            "calendar_date": MONDAY,
            "dataset": "d",
            "timetable_time": due,
            "actual_time": came,
        }
        | fields
    )


def packed(item_id, target):
    return {
        "row_id": 1,
        "item_id": item_id,
        "start": "2024-11-18 00:00:00",
        "freq": "15min",
        "target": target,
    }


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the selected columns, with rows sorted."""

    def assert_query_result(query, columns, expected, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        result = to_sorted_rows(query(spark, str(tmp_path)).select(columns.split()))
        assert result == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]

    return assert_query_result


def test_column_names_are_lowercased(spark):
    df = spark.sql("SELECT 1 AS ROUTE, 2 AS `Stop.Id`")
    assert lowercase_names(df).first().asDict() == {"route": 1, "stop.id": 2}


def test_arrival_date_is_adjusted_across_midnight(expect):
    rows = [
        record("23:55", "00:01"),
        record("00:02", "23:59"),
        record("23:00", "01:00"),
    ]
    arrivals = [
        datetime(2024, 11, 17, 23, 59),
        datetime(2024, 11, 19, 0, 1),
        datetime(2024, 11, 19, 1, 0),
    ]
    expected = zip(arrivals, (-3, 6, 60))
    expect(
        preparation.corrected_stop_records,
        "actual_time lateness_minutes",
        expected,
        stop_records=rows,
    )


def test_on_time_includes_one_minute_late_but_not_one_minute_early(expect):
    rows = [
        *map(call, (-1, 0, 1, 2, None)),
        call(0.5, route=None),
        call(0.5, route="a"),
    ]
    expected = [
        (1, "a", 1, 0.5, 0, 1, 0),
        (2, "r", 4, 1.7, 0.25, 0.5, 0.25),
        (3, None, 1, 0.5, 0, 1, 0),
    ]
    columns = "position route records q90 early_share on_time_share late_share"
    expect(routes.route_punctuality_scorecard, columns, expected, labelled_stops=rows)


def test_timetable_adjustments_require_ten_uncapped_records(expect):
    stops = {1: [4] * 10, 2: [4] * 9 + [60], 3: [60, 60, -60, 0], 4: [-2, 3], 5: [60]}
    rows = [
        call(late, route_variant="v", transit_stop=stop)
        for stop, values in stops.items()
        for late in values
    ]
    expected = [
        (1, 10, 3, 0, 1, True),
        (2, 9, 3, 0, 1, False),
        (3, 1, 0, 1, 1, False),
        (4, 2, -2, 0, 0.5, False),
    ]
    columns = "transit_stop records shift_minutes on_time_share shifted_on_time_share enough_evidence"
    expect(routes.timetable_adjustments, columns, expected, labelled_stops=rows)


def test_percentiles_use_nearest_rank(expect):
    rows = [record(came=f"08:0{late}") for late in (1, 2, 3, 4)]
    expected = [(5, 1), (25, 1), (50, 2), (75, 3), (95, 4)]
    expect(
        routes.approx_route_quantiles, "level_pct lateness", expected, stop_records=rows
    )


def test_extreme_lateness_excludes_exactly_thirty_minutes(expect):
    rows = [call(late, suburb="a", transit_stop=late) for late in (1, 2, 30, 31)] + [
        call(0, route=None)
    ] * 4
    expected = [("a", 4, 1, 4, 0.75, 1, 2), (None, 4, 0, 0, 0, 0, 0)]
    columns = "suburb records routes stops late_share extreme_records extreme_lift"
    expect(routes.suburb_extreme_lateness, columns, expected, labelled_stops=rows)


def test_persistent_lateness_requires_majority_of_days_and_tie_ends_streak(expect):
    daily_lateness = {
        "late": [2, 2, 0, 2],
        "half": [1, -1, 0, 1],
        "early": [-3, -1, 0, -3],
    }
    rows = [
        call(late, route=route, calendar_date=day(n))
        for route in daily_lateness
        for n, late in enumerate(daily_lateness[route])
    ]
    columns = "route days worse_days avg_excess longest_run"
    expect(
        routes.persistently_late_routes,
        columns,
        [("late", 4, 3, 1.5, 2)],
        labelled_stops=rows,
    )


def test_period_change_compares_with_previous_active_period(expect):
    weeks = [
        {"dataset": name, "first_date": day(7 * n)} for n, name in enumerate("zyx")
    ]
    rows = [
        call(0, dataset="z"),
        call(2, dataset="z"),
        call(4, dataset="x"),
        call(6, dataset="x"),
        call(9),
    ]
    expected = [("x", "z", 4, 4 / sqrt(2))]
    columns = "dataset previous_dataset change t_statistic"
    expect(
        routes.route_period_change,
        columns,
        expected,
        labelled_stops=rows,
        collection_weeks=weeks,
    )


def test_stop_density_is_bucketed_by_powers_of_two(expect):
    arrivals = [
        (1.0, "08:01"),
        (1.0, "08:02"),
        (1.0, "08:30"),
        (90.0, "08:31"),
        (0.0, "08:09"),
        (90.5, "08:09"),
    ]
    rows = [
        record(came=actual, latitude=lat, longitude=1.0, transit_stop=n)
        for n, (lat, actual) in enumerate(arrivals)
    ]
    expected = [(1, 1, 1, 1), (2, 3, 2 / 3, 0)]
    columns = "min_stops records late_share extreme_share"
    expect(routes.lateness_by_stop_density, columns, expected, stop_records=rows)


def test_interaction_is_residual_after_variant_and_hour_effects(expect):
    cells = [("a", 8, 4), ("a", 9, 0), ("b", 8, 0), ("b", 9, 0)]
    rows = [
        call(late, route_variant=name, timetable_time=datetime(2024, 11, 18, hour))
        for name, hour, late in cells
    ]
    expected = [("a", 8, 1, 1), ("a", 9, -1, 2), ("b", 8, -1, 1), ("b", 9, 1, 2)]
    columns = "route_variant timetable_hr interaction position"
    expect(routes.variant_hour_interaction, columns, expected, labelled_stops=rows)


def test_delay_growth_uses_minimum_lateness_at_consecutive_stops(expect):
    arrivals = [(1, "08:01"), (2, "08:09"), (2, "08:03"), (3, "08:03"), (5, "08:20")]
    rows = [
        record(came=actual, transit_stop_sequence=seq, transit_stop=10 * seq)
        for seq, actual in arrivals
    ]
    rows.append(record(transit_stop_sequence=4, transit_stop=40, vehicletrip="another"))
    expected = [(10, 20, 1, 2, 1), (20, 30, 1, 0, 0)]
    columns = "from_stop to_stop passes avg_gain losing_share"
    expect(routes.delay_growth_between_stops, columns, expected, stop_records=rows)


def test_load_factor_uses_only_records_with_known_occupancy(expect):
    rows = [
        record(capacity_bucket=" LOW ", total_capacity=80),
        record(capacity_bucket="full"),
    ]
    rows.append(record(capacity_bucket="not counted"))
    expected = [(3, 2, 0.55, 20)]
    columns = "records rated load_factor avg_passengers"
    expect(
        routes.route_load_factor,
        columns,
        expected,
        stop_records=rows,
        occupancy_levels=LOAD_SHARE_ROWS,
    )


def test_lateness_slope_is_null_for_single_occupancy_level(expect):
    rows = [
        call(0, capacity_bucket="low"),
        call(6, capacity_bucket="full"),
        call(0, capacity_bucket="low", route="s"),
    ]
    expected = [
        ("network", None, 3, 1.0, 10.0),
        ("route", "r", 2, 1.0, 10.0),
        ("route", "s", 1, None, None),
    ]
    columns = "scope route records r slope"
    expect(
        routes.occupancy_lateness,
        columns,
        expected,
        labelled_stops=rows,
        occupancy_levels=LOAD_SHARE_ROWS,
    )


def test_headways_span_hours_but_not_days(expect):
    rows = [
        *map(record, ("08:00", "08:00", "08:59", "09:00", "9:30")),
        record("08:30", calendar_date=day(1)),
    ]
    expected = [(8, 3, 2, 1.5, 59), (9, 1, 1, 1, 1)]
    columns = "timetable_hr services days services_per_hour avg_gap"
    expect(routes.service_frequency, columns, expected, stop_records=rows)


def test_headways_at_thresholds_are_neither_bunched_nor_stretched(expect):
    # The scheduled 20-minute headways are actually 5, 30, 4 and 31. A 60-minute headway is included; 61 is excluded.
    times = {
        "08:00": "08:15",
        "08:20": "08:20",
        "08:40": "08:50",
        "09:00": "08:54",
        "09:20": "09:25",
    }
    rows = [
        record(*pair) for pair in (times | {"10:20": "10:25", "11:21": "11:21"}).items()
    ]
    columns = "gaps avg_scheduled_gap bunched_share stretched_share"
    expect(routes.headway_regularity, columns, [(5, 28, 0.2, 0.2)], stop_records=rows)


def test_crowded_hour_requires_majority_of_trips_crowded(expect):
    trips = {
        "08:00": "full",
        "08:10": "busy",
        "09:00": "full",
        "09:10": "low",
        "09:59": "low",
    }
    rows = [
        record(scheduled, vehicletrip=scheduled, capacity_bucket=load)
        for scheduled, load in trips.items()
    ]
    rows.append(record("10:30", vehicletrip="09:59", capacity_bucket="full"))
    columns = "timetable_hr trips crowded_trips"
    expect(
        routes.crowded_route_hours,
        columns,
        [(9, 3, 2)],
        stop_records=rows,
        occupancy_levels=LOAD_SHARE_ROWS,
    )


def test_infers_narrowest_type_that_fits_all_values(expect):
    lines = [
        "header",
        "2147483647,2147483648,007,2024-02-29,2023-02-29",
        "-1,1,1.5,,2023-02-28",
    ]
    rows = [
        {"dataset": "d", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    column_profiles = [
        (2, 0, "int"),
        (2, 0, "bigint"),
        (2, 1, "double"),
        (1, 0, "date"),
        (2, 0, "string"),
    ]
    expected = [
        (position, *row)
        for position, row in enumerate(column_profiles + [(0, 0, "string")] * 20, 1)
    ]
    expect(
        quality.infer_csv_types,
        "position filled leading_zeros inferred_type",
        expected,
        stop_csv_lines=rows,
    )


def test_collection_week_bounds_are_inclusive(expect):
    capacities = {"seated_capacity": 2**31 - 1, "standing_capacity": 1}
    rows = [record(calendar_date=day(n), **capacities) for n in (-1, 0, 6, 7, 7)] + [
        record(total_capacity=0, **capacities)
    ]
    weeks = [{"dataset": "d", "first_date": day(0), "last_date": day(6)}]
    rules = "bad_actual_time bad_timetable_time capacity_mismatch no_actual_time no_date outside_week repeated"
    expected = list(zip(rules.split(), (0, 0, 1, 0, 0, 3, 1)))
    expect(
        quality.validate_stop_records,
        "rule failed",
        expected,
        stop_records=rows,
        collection_weeks=weeks,
    )


def test_missing_time_rate_is_compared_with_overall_rate(expect):
    def audit_by_depot(spark, data_dir):
        return quality.missing_actual_time_audit(spark, data_dir).filter(
            "factor = 'depot'"
        )

    rows = [record(came=None)] * 4 + [record(came="", depot=None)] * 4
    expect(
        audit_by_depot,
        "level missing z_score",
        [("north", 4, 2), (None, 0, -2)],
        stop_records=rows,
    )


def test_trips_are_classified_by_reporting_completeness(expect):
    trips = {"a": ["08:00"], "b": ["08:00", None], "c": [None] * 3, None: [None]}
    rows = [
        record(came=actual, vehicletrip=trip)
        for trip, times in trips.items()
        for actual in times
    ]
    columns = "complete_trips patchy_trips silent_trips missing silent_share"
    expect(
        quality.depot_trip_reporting, columns, [(1, 1, 1, 4, 0.75)], stop_records=rows
    )


def test_coverage_counts_only_dates_present_in_data(expect):
    route_dates = [
        ("r", day(0)),
        ("r", day(9)),
        ("r", day(9)),
        ("r", None),
        ("s", day(4)),
    ]
    tables = {
        "stop_records": [
            record(route=route, calendar_date=service_date)
            for route, service_date in route_dates
        ],
        "labelled_stops": [
            call(0, route=route, calendar_date=service_date)
            for route, service_date in route_dates
        ],
    }
    expected = [("r", 2, 2 / 3, [day(4)]), ("s", 1, 1 / 3, [day(0), day(9)])]
    expect(
        quality.route_temporal_coverage,
        "route days coverage missing_dates",
        expected,
        **tables,
    )


def test_sixty_minute_lateness_cap_is_inclusive(expect):
    rows = [
        record(came=actual) for actual in ("06:59", "07:00", "09:00", "09:01", "09:05")
    ]
    columns = "records min_lateness max_lateness below_cap above_cap avg_capped"
    expect(
        quality.lateness_outlier_profile,
        columns,
        [(5, -61, 65, 1, 2, 12)] * 2,
        stop_records=rows,
    )


def test_twelve_hours_late_wraps_to_early(expect):
    rows = [
        record("23:58", "00:03"),
        record("00:00", "12:00"),
        record("00:00", "11:59"),
    ]
    expected = [
        ("30+ min Late", "30+ min Late", 60),
        ("30+ min Late", "Early", -60),
        ("Early", "1–5 min Late", 5),
    ]
    columns = "plain_bucket corrected_bucket avg_corrected"
    expect(quality.midnight_correction_impact, columns, expected, stop_records=rows)


def test_series_eligibility_requires_ten_observed_slots(expect):
    required_fields = {
        "route_variant": "v",
        "seated_capacity": 1,
        "standing_capacity": 1,
    }
    slots_by_suburb = {"nine": [0, 0, *range(1, 9)], "one": [0], "ten": [*range(9), 19]}
    rows = [
        call(
            0,
            suburb=name,
            timetable_time=datetime(2024, 11, 18) + timedelta(minutes=15 * slot),
            **required_fields,
        )
        for name, slots in slots_by_suburb.items()
        for slot in slots
    ]
    expected = [
        ("v_nine", 10, False, 9, 0, 0),
        ("v_one", 1, False, 1, 0, 0),
        ("v_ten", 10, True, 20, 0.5, 10),
    ]
    columns = "item_id records eligible total_slots filled_share longest_gap"
    expect(series.series_gap_report, columns, expected, labelled_stops=rows)


def test_autocorrelation_requires_non_constant_series_longer_than_lag(expect):
    rows = [packed("zigzag", [1, 3, 1, 3]), packed("flat", [2] * 9)]
    expect(
        series.series_autocorrelation,
        "lag n_items avg_r",
        [(1, 1, -0.75)],
        packed_series=rows,
    )


def test_baseline_errors_on_linear_trend(expect):
    def backtest_first_and_last_roll(spark, data_dir):
        return forecasts.rolling_backtest(spark, data_dir).filter("roll IN (0, 7)")

    rows = [packed("ramp", list(range(192))), packed("no history", [5] * 96)]
    mae_by_method = {"context_median": 30, "last_value": 6.5, "seasonal": 96}
    expected = [
        (method, roll, 1, mae)
        for method, mae in mae_by_method.items()
        for roll in (0, 7)
    ]
    expect(
        backtest_first_and_last_roll,
        "method roll n_items mae",
        expected,
        packed_series=rows,
    )


@pytest.fixture
def guesses():
    """Return actuals of 1, 9 and 10, with pretrained quantiles of 10p at level p and constant fine-tuned forecasts."""
    actuals = {"a": 1, "b": 9, "c": 10}
    sample_paths = [
        ("pretrained", item_id, value) for item_id in actuals for value in (0, 10)
    ]
    sample_paths += [("fine_tuned", "a", 5), ("fine_tuned", "b", 9)]
    return {
        "packed_series": [
            packed(item_id, [0] + [value] * 12) for item_id, value in actuals.items()
        ],
        "forecast_paths": [
            {
                "model": model,
                "item_id": item_id,
                "path_no": value,
                "path_values": [value] * 12,
            }
            for model, item_id, value in sample_paths
        ],
    }


def test_prediction_interval_bounds_are_inclusive(expect, guesses):
    expected = [("fine_tuned", 2, -2, 0, 0.5)] * 12 + [
        ("pretrained", 3, 5 / 3, 8.0, 2 / 3)
    ] * 12
    expect(
        forecasts.forecast_error_by_step,
        "model n_items bias band_width coverage",
        expected,
        **guesses,
    )


def test_actual_equal_to_quantile_counts_as_below(expect, guesses):
    def get_tail_quantile_loss(spark, data_dir):
        return forecasts.forecast_loss_by_level(spark, data_dir).filter(
            "model = 'pretrained' AND level_pct IN (10, 90)"
        )

    expected = [(10, 36, 12 * 1.7, 1 / 3), (90, 36, 12 * 1.7, 2 / 3)]
    expect(
        get_tail_quantile_loss, "level_pct points loss below_share", expected, **guesses
    )


def test_tie_between_models_does_not_count_as_win(expect, guesses):
    expect(
        forecasts.fine_tuning_gain,
        "n_items avg_gain win_share t_statistic",
        [(2, 2, 0.5, 1.0)] * 12,
        **guesses,
    )

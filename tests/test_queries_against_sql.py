"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import math

import pytest

from tests.support import assert_same_table, run_sql
from timepoint.cli import QUERIES
from timepoint.plans import (
    exploration,
    exploration_sql,
    forecasts,
    forecasts_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    regression,
    regression_sql,
    routes,
    routes_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    preparation.ingest_stop_csv: preparation_sql.TYPED_DELIVERIES,
    preparation.prepare_stop_records: preparation_sql.PREPARED_RECORDS,
    preparation.corrected_stop_records: preparation_sql.CORRECTED_RECORDS,
    preparation.stop_record_summary: preparation_sql.RECORD_SUMMARY,
    preparation.build_feature_table: preparation_sql.FEATURE_TABLE_SUMMARY,
    preparation.reload_feature_period: preparation_sql.FEATURE_TABLE_BY_DATE,
    preparation.feature_csv_handoff: preparation_sql.REGRESSION_INPUTS,
    quality.infer_csv_types: quality_sql.INFERRED_CELL_TYPES,
    quality.validate_stop_records: quality_sql.RULE_FAILURES,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.missing_actual_time_audit: quality_sql.MISSING_ACTUAL_TIMES,
    quality.depot_trip_reporting: quality_sql.TRIP_REPORTING,
    quality.route_temporal_coverage: quality_sql.ROUTE_COVERAGE,
    quality.lateness_outlier_profile: quality_sql.LATENESS_OUTLIERS,
    quality.midnight_correction_impact: quality_sql.MIDNIGHT_CORRECTION,
    quality.category_cardinality: quality_sql.TEXT_LEVELS,
    exploration.explore_lateness: exploration_sql.LATENESS_OVERVIEW,
    exploration.time_of_day_profile: exploration_sql.TIME_OF_DAY_PROFILE,
    exploration.bus_type_bucket_pivot: exploration_sql.BUCKETS_BY_BUS_TYPE,
    exploration.describe_columns: exploration_sql.SUMMARY_STATISTICS,
    exploration.weekday_profile: exploration_sql.WEEKDAY_PROFILE,
    exploration.weekday_minute_profile: exploration_sql.WEEKDAY_MINUTE_PROFILE,
    exploration.weekend_weekday_profile: exploration_sql.WEEKEND_VS_WEEKDAYS,
    exploration.lateness_histogram: exploration_sql.LATENESS_HISTOGRAM,
    exploration.lateness_density: exploration_sql.LATENESS_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    routes.route_punctuality_scorecard: routes_sql.ROUTE_SCORECARD,
    routes.approx_route_quantiles: routes_sql.ROUTE_PERCENTILES,
    routes.suburb_extreme_lateness: routes_sql.SUBURB_EXTREMES,
    routes.persistently_late_routes: routes_sql.PERSISTENTLY_LATE_ROUTES,
    routes.route_period_change: routes_sql.PERIOD_CHANGES,
    routes.lateness_by_stop_density: routes_sql.LATENESS_BY_STOP_DENSITY,
    routes.peak_offpeak_by_route: routes_sql.PEAK_VS_OFFPEAK,
    routes.variant_hour_interaction: routes_sql.VARIANT_HOUR_INTERACTION,
    routes.delay_growth_between_stops: routes_sql.DELAY_GROWTH,
    routes.lateness_by_stop_sequence: routes_sql.PUNCTUALITY_BY_SEQUENCE,
    routes.timetable_adjustments: routes_sql.BEST_TIMETABLE_SHIFTS,
    routes.route_load_factor: routes_sql.ROUTE_LOAD,
    routes.occupancy_lateness: routes_sql.LATENESS_BY_LOAD,
    routes.service_frequency: routes_sql.SERVICE_FREQUENCY,
    routes.headway_regularity: routes_sql.HEADWAY_REGULARITY,
    routes.crowded_route_hours: routes_sql.CROWDED_HOURS,
    regression.fit_feature_encoders: regression_sql.ENCODED_FEATURES,
    regression.design_matrix: regression_sql.DESIGN_MATRIX,
    series.build_series_dataset: series_sql.SERIES_DATASET,
    series.merge_series_slots: series_sql.MERGED_SLOTS,
    series.sort_series_input: series_sql.SORTED_OBSERVATIONS,
    series.series_filled_slots: series_sql.FILLED_SLOTS,
    series.series_segments: series_sql.SERIES_SEGMENTS,
    series.series_gap_report: series_sql.SERIES_GAPS,
    series.parse_series_text: series_sql.PARSED_SERIES,
    series.unpack_series: series_sql.UNPACKED_SERIES,
    series.series_autocorrelation: series_sql.AUTOCORRELATION,
    series.series_start_split: series_sql.START_SPLIT,
    series.first_series_contexts: series_sql.FIRST_CONTEXTS,
    series.training_windows: series_sql.TRAINING_WINDOWS,
    series.backtest_windows: series_sql.BACKTEST_WINDOWS,
    forecasts.forecast_series_zero_shot: forecasts_sql.ZERO_SHOT_FORECASTS,
    forecasts.forecast_built_series: forecasts_sql.BUILT_SERIES_FORECASTS,
    forecasts.forecast_next_trips: forecasts_sql.NEXT_CALLS,
    forecasts.raw_records_to_forecasts: forecasts_sql.FORECASTS_FROM_RECORDS,
    forecasts.rolling_backtest: forecasts_sql.BASELINE_ERRORS,
    forecasts.zero_shot_backtests: forecasts_sql.ZERO_SHOT_SCORES,
    forecasts.forecast_path_quantiles: forecasts_sql.PATH_QUANTILES,
    forecasts.evaluate_forecasts: forecasts_sql.MODEL_SCORES,
    forecasts.forecast_mase_by_item: forecasts_sql.MASE_BY_ITEM,
    forecasts.forecast_loss_by_level: forecasts_sql.LOSS_BY_LEVEL,
    forecasts.forecast_error_by_step: forecasts_sql.ERROR_BY_STEP,
    forecasts.fine_tuning_gain: forecasts_sql.FINE_TUNING_GAIN,
    streams.stream_feature_table: streams_sql.FEATURE_TABLE,
    streams.stream_bucket_counts: streams_sql.BUCKET_COUNTS,
    streams.stream_route_windows: streams_sql.ROUTE_SLOTS,
    streams.stream_series_forecast: streams_sql.LATEST_FORECASTS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_table(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if query not in SQL_BY_QUERY]
)
def test_query_without_sql_equivalent_handles_empty_tables(spark, empty_dir, query):
    float_values = [
        value
        for row in query(spark, empty_dir).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))

"""DuckDB SQL equivalents of the queries in :mod:`timepoint.plans.routes`."""

from timepoint.plans.shared_sql import RECORDS, TIMED_RECORDS

_LABELLED_CALLS = "(SELECT *, lateness_minutes AS late FROM labelled_stops WHERE lateness_minutes IS NOT NULL)"

_PUNCTUALITY_METRICS = """
    count(*) AS records, avg(late) AS avg_lateness, stddev_samp(late) AS sd_lateness,
    quantile_cont(late, 0.5) AS q50, quantile_cont(late, 0.9) AS q90, avg((late <= -1)::INT) AS early_share,
    avg((late > -1 AND late <= 1)::INT) AS on_time_share, avg((late > 1)::INT) AS late_share"""

ROUTE_SCORECARD = f"""
SELECT route, (row_number() OVER (ORDER BY avg(late) DESC, route NULLS LAST))::INT AS position, {_PUNCTUALITY_METRICS}
FROM {_LABELLED_CALLS} GROUP BY route
"""

PUNCTUALITY_BY_SEQUENCE = f"SELECT transit_stop_sequence, {_PUNCTUALITY_METRICS} FROM {_LABELLED_CALLS} GROUP BY ALL"

BEST_TIMETABLE_SHIFTS = f"""
SELECT route_variant, transit_stop, count(*) AS records, avg((late > -1 AND late <= 1)::INT) AS on_time_share,
       shift_minutes, avg((late - shift_minutes > -1 AND late - shift_minutes <= 1)::INT) AS shifted_on_time_share,
       count(*) >= 10 AS enough_evidence
FROM (SELECT *, unnest(range(-61, 62))::INT AS shift_minutes FROM {_LABELLED_CALLS})
WHERE route_variant IS NOT NULL AND transit_stop IS NOT NULL AND abs(late) < 60
GROUP BY route_variant, transit_stop, shift_minutes
QUALIFY row_number() OVER (PARTITION BY route_variant, transit_stop
                           ORDER BY shifted_on_time_share DESC, abs(shift_minutes), shift_minutes) = 1
"""

ROUTE_PERCENTILES = f"""
SELECT dataset, route, level_pct, len(sorted) AS records, sorted[(level_pct * records + 99) // 100] AS lateness
FROM (SELECT dataset, route, list_sort(list(lateness_minutes)) AS sorted, unnest([5, 25, 50, 75, 95]) AS level_pct
      FROM {TIMED_RECORDS} GROUP BY dataset, route)
"""

SUBURB_EXTREMES = f"""
SELECT suburb, count(*) AS records, count(DISTINCT route) AS routes, count(DISTINCT transit_stop) AS stops,
       avg((late > 1)::INT) AS late_share, count(*) FILTER (late > 30) AS extreme_records,
       avg((late > 30)::INT) AS extreme_share,
       extreme_share / (SELECT nullif(avg((late > 30)::INT), 0) FROM {_LABELLED_CALLS}) AS extreme_lift
FROM {_LABELLED_CALLS} GROUP BY suburb
"""

PERSISTENTLY_LATE_ROUTES = f"""
WITH daily AS (
    SELECT DISTINCT route, calendar_date,
           avg(late) OVER (PARTITION BY route, calendar_date) - avg(late) OVER (PARTITION BY calendar_date) AS excess
    FROM {_LABELLED_CALLS} WHERE route IS NOT NULL AND calendar_date IS NOT NULL)
SELECT route, count(*)::INT AS days, (count(*) FILTER (excess > 0))::INT AS worse_days, avg(excess) AS avg_excess,
       list_max(list_transform(
           string_split(string_agg(CASE WHEN excess > 0 THEN 'w' ELSE ' ' END, '' ORDER BY calendar_date), ' '),
           lambda run: len(run)))::INT AS longest_run
FROM daily GROUP BY route HAVING worse_days * 2 > days
"""

PERIOD_CHANGES = """
SELECT route, dataset, lag(dataset) OVER periods AS previous_dataset, records, avg_lateness,
       avg_lateness - lag(avg_lateness) OVER periods AS change,
       change / nullif(sqrt(variance + lag(variance) OVER periods), 0) AS t_statistic
FROM (SELECT route, dataset, first_date, count(*) AS records, avg(lateness_minutes) AS avg_lateness,
             var_samp(lateness_minutes) / count(*) AS variance
      FROM labelled_stops JOIN collection_weeks USING (dataset)
      WHERE route IS NOT NULL AND lateness_minutes IS NOT NULL GROUP BY ALL)
WINDOW periods AS (PARTITION BY route ORDER BY first_date, dataset) QUALIFY previous_dataset IS NOT NULL
"""

LATENESS_BY_STOP_DENSITY = f"""
WITH located AS (
    SELECT *, [floor(latitude * 50), floor(longitude * 50)] AS cell FROM {TIMED_RECORDS}
    WHERE transit_stop IS NOT NULL AND latitude <> 0 AND longitude <> 0
      AND abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT pow(2, floor(log2(stops)))::BIGINT AS min_stops, count(DISTINCT cell) AS cells, count(*) AS records,
       avg(lateness_minutes) AS avg_lateness, avg((lateness_minutes > 1)::INT) AS late_share,
       avg((lateness_minutes > 30)::INT) AS extreme_share
FROM located JOIN (SELECT cell, count(DISTINCT transit_stop) AS stops FROM located GROUP BY cell) USING (cell)
GROUP BY ALL
"""

PEAK_VS_OFFPEAK = f"""
SELECT route, count(*) FILTER (peak) AS peak_records, count(*) FILTER (NOT peak) AS offpeak_records,
       avg(late) FILTER (peak) AS peak_lateness, avg(late) FILTER (NOT peak) AS offpeak_lateness,
       peak_lateness - offpeak_lateness AS peak_penalty
FROM (SELECT *, hour(timetable_time) BETWEEN 15 AND 17 AS peak FROM {_LABELLED_CALLS} WHERE timetable_time IS NOT NULL)
GROUP BY route
"""

VARIANT_HOUR_INTERACTION = f"""
WITH calls AS (
    SELECT route_variant, hour(timetable_time)::INT AS timetable_hr, late,
           avg(late) OVER (PARTITION BY route_variant) + avg(late) OVER (PARTITION BY hour(timetable_time))
               - avg(late) OVER () AS expected
    FROM {_LABELLED_CALLS} WHERE route_variant IS NOT NULL AND timetable_time IS NOT NULL)
SELECT route_variant, timetable_hr, count(*) AS records, avg(late) AS avg_lateness,
       avg(late - expected) AS interaction,
       (row_number() OVER (PARTITION BY route_variant ORDER BY avg(late) DESC, timetable_hr))::INT AS position
FROM calls GROUP BY route_variant, timetable_hr
"""

DELAY_GROWTH = f"""
WITH calls AS (
    SELECT calendar_date, vehicletrip, transit_stop_sequence::BIGINT AS place, transit_stop, lateness_minutes AS late
    FROM {TIMED_RECORDS} WHERE transit_stop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY calendar_date, vehicletrip, place ORDER BY late, transit_stop) = 1)
SELECT a.transit_stop AS from_stop, b.transit_stop AS to_stop, count(*) AS passes,
       avg(b.late - a.late) AS avg_gain, max(b.late - a.late) AS max_gain,
       avg((b.late > a.late)::INT) AS losing_share
FROM calls a JOIN calls b
  ON a.calendar_date = b.calendar_date AND a.vehicletrip = b.vehicletrip AND b.place = a.place + 1
GROUP BY ALL
"""

ROUTE_LOAD = f"""
SELECT route, direction, count(*) AS records, count(load_share) AS rated, avg(load_share) AS load_factor,
       avg(load_share * total_capacity) AS avg_passengers
FROM {RECORDS} LEFT JOIN occupancy_levels USING (capacity_bucket) GROUP BY ALL
"""

LATENESS_BY_LOAD = f"""
SELECT CASE grouping(route) WHEN 1 THEN 'network' ELSE 'route' END AS scope, route, count(*) AS records,
       avg(load_share) AS avg_load, avg(late) AS avg_lateness,
       CASE WHEN min(load_share) < max(load_share) AND min(late) < max(late) THEN corr(late, load_share) END AS r,
       CASE WHEN min(load_share) < max(load_share) THEN regr_slope(late, load_share) END AS slope
FROM {_LABELLED_CALLS} JOIN occupancy_levels USING (capacity_bucket) GROUP BY ROLLUP (route)
"""

SERVICE_FREQUENCY = f"""
WITH services AS (
    SELECT DISTINCT route, direction, transit_stop, calendar_date, timetable_time FROM {RECORDS}
    WHERE route IS NOT NULL AND direction IS NOT NULL AND transit_stop IS NOT NULL AND timetable_time IS NOT NULL),
gaps AS (
    SELECT *, date_diff('minute', lag(timetable_time) OVER day, timetable_time) AS gap FROM services
    WINDOW day AS (PARTITION BY route, direction, transit_stop, calendar_date ORDER BY timetable_time))
SELECT route, direction, transit_stop, hour(timetable_time)::INT AS timetable_hr, count(*) AS services,
       count(DISTINCT calendar_date)::INT AS days, services / days AS services_per_hour, avg(gap) AS avg_gap
FROM gaps GROUP BY route, direction, transit_stop, timetable_hr
"""

HEADWAY_REGULARITY = f"""
WITH services AS (
    SELECT route, direction, transit_stop, calendar_date, epoch(timetable_time) / 60 AS scheduled,
           scheduled + greatest(-60, least(60, min((delay + 2160) % 1440 - 720))) AS arrived
    FROM {TIMED_RECORDS} WHERE route IS NOT NULL AND direction IS NOT NULL AND transit_stop IS NOT NULL
    GROUP BY route, direction, transit_stop, calendar_date, timetable_time),
gaps AS (
    SELECT *, scheduled - lag(scheduled) OVER day AS planned, arrived - lag(arrived) OVER day AS actual FROM services
    WINDOW day AS (PARTITION BY route, direction, transit_stop, calendar_date ORDER BY scheduled))
SELECT route, direction, count(*) AS gaps, avg(planned) AS avg_scheduled_gap,
       avg(abs(actual - planned)) AS avg_gap_error, avg((actual < planned / 4)::INT) AS bunched_share,
       avg((actual > planned * 1.5)::INT) AS stretched_share
FROM gaps WHERE planned <= 60 GROUP BY ALL
"""

CROWDED_HOURS = f"""
WITH runs AS (
    SELECT route, direction, calendar_date, vehicletrip, hour(min(timetable_time))::INT AS timetable_hr,
           max(total_capacity) AS capacity, bool_or(load_share >= 0.85::DOUBLE) AS crowded
    FROM {RECORDS} JOIN occupancy_levels USING (capacity_bucket)
    WHERE route IS NOT NULL AND direction IS NOT NULL AND vehicletrip IS NOT NULL AND timetable_time IS NOT NULL
    GROUP BY ALL)
SELECT route, direction, timetable_hr, count(*) AS trips, count(*) FILTER (crowded) AS crowded_trips,
       count(DISTINCT calendar_date)::INT AS days, trips / days AS trips_per_day, avg(capacity) AS avg_capacity
FROM runs GROUP BY route, direction, timetable_hr HAVING crowded_trips * 2 > trips
"""

"""DuckDB SQL for the results of :mod:`timepoint.plans.quality`."""

from timepoint import schemas
from timepoint.plans.shared_sql import (
    CLOCK_PATTERN,
    CSV_CELLS,
    RECORDS,
    TIMED_RECORDS,
    bucket,
    cap_minutes,
)

INFERRED_CELL_TYPES = f"""
WITH classified AS (
    SELECT dataset, position::INT AS position, cells[position] AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS whole,
           regexp_full_match(cell, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AS number
    FROM (SELECT *, unnest(range(1, 26)) AS position FROM {CSV_CELLS}))
SELECT dataset, position, count(cell) AS filled, count(*) FILTER (number) AS numbers,
       count(*) FILTER (number AND regexp_matches(cell, '^[+-]?0[0-9]')) AS leading_zeros,
       CASE WHEN filled = 0 THEN 'string'
            WHEN filled = count(try_cast(cell AS INT)) FILTER (whole) THEN 'int'
            WHEN filled = count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN filled = numbers THEN 'double'
            WHEN filled = count(try_cast(cell AS DATE)) FILTER (cell LIKE '____-__-__') THEN 'date'
            ELSE 'string' END AS inferred_type
FROM classified GROUP BY dataset, position
"""

RULE_FAILURES = f"""
WITH copies AS (SELECT *, count(*) AS n FROM stop_records GROUP BY ALL),
failures AS (
    SELECT dataset, sum(n)::BIGINT AS records,
           sum(n) FILTER (calendar_date IS NULL) AS no_date,
           sum(n) FILTER (calendar_date < first_date OR calendar_date > last_date) AS outside_week,
           sum(n) FILTER (actual_time IS NULL) AS no_actual_time,
           sum(n) FILTER (NOT regexp_full_match(actual_time, {CLOCK_PATTERN})) AS bad_actual_time,
           sum(n) FILTER (NOT regexp_full_match(coalesce(timetable_time, ''), {CLOCK_PATTERN})) AS bad_timetable_time,
           sum(n) FILTER (total_capacity <> seated_capacity::BIGINT + standing_capacity) AS capacity_mismatch,
           sum(n - 1) AS repeated
    FROM copies LEFT JOIN collection_weeks USING (dataset) GROUP BY dataset)
SELECT dataset, rule, records, coalesce(n, 0)::BIGINT AS failed
FROM failures UNPIVOT INCLUDE NULLS (n FOR rule IN (COLUMNS(* EXCLUDE (dataset, records))))
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS position,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS records,
               count({field.name}) AS non_null, 1 - non_null / nullif(records, 0) AS null_share
        FROM stop_records"""
    for position, field in enumerate(schemas.STOP_RECORDS, start=1)
)

_MISSING_BY_LEVEL = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, lower(trim({factor}, ' ')) AS level, count(*) AS records,
               count(*) - count(actual_time) AS missing FROM stop_records GROUP BY level"""
    for factor in ("dataset", "depot", "route", "bus_configuration", "time_period")
)
MISSING_ACTUAL_TIMES = f"""
SELECT * EXCLUDE (p), missing / records AS missing_share,
       (missing_share - p) / nullif(sqrt(p * (1 - p) / records), 0) AS z_score
FROM (SELECT *, (SELECT avg((actual_time IS NULL)::INT) FROM stop_records) AS p FROM ({_MISSING_BY_LEVEL}))
"""

TRIP_REPORTING = f"""
SELECT depot, count(*) FILTER (complete) AS complete_trips, count(*) FILTER (heard AND NOT complete) AS patchy_trips,
       count(*) FILTER (NOT heard) AS silent_trips, sum(gaps)::BIGINT AS missing,
       coalesce(sum(gaps) FILTER (NOT heard), 0) / nullif(missing, 0) AS silent_share
FROM (SELECT depot, bool_and(reported) AS complete, bool_or(reported) AS heard, count(*) FILTER (NOT reported) AS gaps
      FROM {RECORDS} WHERE calendar_date IS NOT NULL AND vehicletrip IS NOT NULL
      GROUP BY depot, calendar_date, vehicletrip)
GROUP BY depot
"""

ROUTE_COVERAGE = f"""
WITH days AS (SELECT DISTINCT route, calendar_date AS day FROM {RECORDS} WHERE calendar_date IS NOT NULL),
routes AS (SELECT route, list(day) AS own, (SELECT list_sort(list(DISTINCT day)) FROM days) AS network
           FROM days GROUP BY route)
SELECT route, list_min(own) AS first_date, list_max(own) AS last_date, len(own)::INT AS days,
       len(own) / len(network) AS coverage,
       list_filter(network, lambda day: NOT list_contains(own, day)) AS missing_dates
FROM routes
"""

LATENESS_OUTLIERS = f"""
SELECT dataset, count(*) AS records, min(delay) AS min_lateness, max(delay) AS max_lateness,
       avg(delay) AS avg_lateness, stddev_samp(delay) AS sd_lateness,
       (min_lateness - avg_lateness) / nullif(sd_lateness, 0) AS min_z,
       (max_lateness - avg_lateness) / nullif(sd_lateness, 0) AS max_z,
       count(*) FILTER (delay < -60) AS below_cap, count(*) FILTER (delay > 60) AS above_cap,
       avg(lateness_minutes) AS avg_capped
FROM {TIMED_RECORDS} GROUP BY ROLLUP (dataset)
"""

MIDNIGHT_CORRECTION = f"""
SELECT {bucket("lateness_minutes")} AS plain_bucket, {bucket("corrected")} AS corrected_bucket,
       count(*) AS records, avg(lateness_minutes) AS avg_plain, avg(corrected) AS avg_corrected
FROM (SELECT *, CASE WHEN delay > 719 THEN delay - 1440 WHEN delay < -720 THEN delay + 1440 ELSE delay END AS moved,
             {cap_minutes("moved")} AS corrected
      FROM {TIMED_RECORDS})
GROUP BY ALL
"""

TEXT_LEVELS = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(DISTINCT {field.name}) AS levels,
               levels - count(DISTINCT {field.name}) FILTER (dataset <> 'new_year') AS new_levels,
               count(*) - count({field.name}) AS "nulls", "nulls" = 0 AS all_text
        FROM labelled_stops"""
    for field in schemas.LABELLED_STOPS
    if field.dataType == schemas.TEXT
)

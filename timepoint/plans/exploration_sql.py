"""DuckDB SQL for the results of :mod:`timepoint.plans.exploration`."""

from timepoint.plans.shared_sql import (
    CALENDAR_FEATURES,
    COMPLETE_CALLS,
    TIMED_RECORDS,
    bucket,
)

_QUARTER_HOUR_LABEL = (
    "strftime(time_bucket(INTERVAL 15 MINUTE, timetable_time), '%H:%M')"
)
_MEASURES = "count(*) AS records, avg(lateness_minutes) AS avg_lateness"

LATENESS_OVERVIEW = f"""
WITH sections AS (
    SELECT 'time_of_day' AS section, {_QUARTER_HOUR_LABEL} AS label, NULL::TEXT AS bucket, {_MEASURES}, 0 AS measure
    FROM labelled_stops GROUP BY 2
    UNION ALL SELECT 'suburb', suburb, NULL, {_MEASURES}, avg_lateness FROM labelled_stops GROUP BY 2
    UNION ALL SELECT 'route', route, NULL, {_MEASURES}, avg_lateness FROM labelled_stops GROUP BY 2
    UNION ALL SELECT 'bus_type', bus_configuration, {bucket("lateness_minutes")}, {_MEASURES}, records
    FROM labelled_stops GROUP BY 2, 3)
SELECT section,
       (row_number() OVER (PARTITION BY section ORDER BY measure DESC NULLS LAST, label NULLS LAST, bucket))::INT
           AS position,
       label, bucket, records, avg_lateness
FROM sections
QUALIFY section = 'time_of_day' OR position <= CASE section WHEN 'bus_type' THEN 10 ELSE 20 END
"""

TIME_OF_DAY_PROFILE = f"""
SELECT (hour(timetable_time) * 60 + minute(timetable_time)) // 15 AS time_bin, {_QUARTER_HOUR_LABEL} AS bin_label,
       {_MEASURES}
FROM {TIMED_RECORDS} GROUP BY ALL
"""

BUCKETS_BY_BUS_TYPE = """
SELECT bus_configuration,
       nullif(count(*) FILTER (late <= -1), 0) AS early,
       nullif(count(*) FILTER (late > -1 AND late <= 1), 0) AS on_time,
       nullif(count(*) FILTER (late > 1 AND late <= 5), 0) AS late_1_5,
       nullif(count(*) FILTER (late > 5 AND late <= 15), 0) AS late_5_15,
       nullif(count(*) FILTER (late > 15 AND late <= 30), 0) AS late_15_30,
       nullif(count(*) FILTER (late > 30), 0) AS late_over_30,
       nullif(count(*) FILTER (late IS NULL), 0) AS "unknown"
FROM (SELECT bus_configuration, lateness_minutes AS late FROM labelled_stops) GROUP BY ALL
"""

_NUMERIC_COLUMNS = [
    "transit_stop",
    "transit_stop_sequence",
    "seated_capacity",
    "standing_capacity",
    "total_capacity",
    "lateness_minutes",
    "is_weekend",
    "timetable_hr_sin",
    "timetable_hr_cos",
    "timetable_min_sin",
    "timetable_min_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "time_seconds",
    "time_bin",
    "hour_of_day",
]
_VARIABLES = f"""(
    SELECT *, {CALENDAR_FEATURES}, floor(epoch(timetable_time::TIME)) AS time_seconds,
           floor(time_seconds / 900) AS time_bin, hour(timetable_time) + minute(timetable_time) / 60 AS hour_of_day
    FROM {COMPLETE_CALLS})"""

SUMMARY_STATISTICS = f"WITH variables AS {_VARIABLES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS variable, count(*) AS records, avg(x) AS mean,
               {"stddev_samp(x)" if name in _NUMERIC_COLUMNS else "NULL"} AS sd, min(x) AS minimum,
               quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
               max(x) AS maximum
        FROM (SELECT {name if name in _NUMERIC_COLUMNS else f"epoch({name})"}::DOUBLE AS x FROM variables)"""
    for name in (*_NUMERIC_COLUMNS, "calendar_date", "timetable_time")
)

_CORRELATION_PAIRS = ", ".join(
    f"""{{'variable_a': '{a}', 'variable_b': '{b}',
         'r': CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END}}"""
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)
CORRELATIONS = (
    f"SELECT unnest([{_CORRELATION_PAIRS}], recursive := true) FROM {_VARIABLES}"
)

WEEKDAY_PROFILE = f"""
SELECT dayname(calendar_date) AS day_name, {_MEASURES}, stddev_samp(lateness_minutes) AS sd_lateness,
       avg_lateness - 1.959964 * sd_lateness / sqrt(records) AS ci_low,
       avg_lateness + 1.959964 * sd_lateness / sqrt(records) AS ci_high
FROM {COMPLETE_CALLS} GROUP BY day_name
"""

WEEKDAY_MINUTE_PROFILE = f"""
SELECT dayname(calendar_date) AS day_name, (hour(timetable_time) * 60 + minute(timetable_time))::INT AS minute_of_day,
       minute_of_day / 60 AS hour_of_day, count(*) AS records, median(lateness_minutes) AS median_lateness,
       stddev_samp(lateness_minutes) AS sd_lateness
FROM {COMPLETE_CALLS} GROUP BY day_name, minute_of_day
"""

WEEKEND_VS_WEEKDAYS = """
SELECT dataset, hour(timetable_time)::INT AS timetable_hr,
       count(*) FILTER (isodow(calendar_date) < 6) AS weekday_records,
       count(*) FILTER (isodow(calendar_date) >= 6) AS weekend_records,
       avg(lateness_minutes) FILTER (isodow(calendar_date) < 6) AS weekday_lateness,
       avg(lateness_minutes) FILTER (isodow(calendar_date) >= 6) AS weekend_lateness,
       weekend_lateness - weekday_lateness AS weekend_gap
FROM labelled_stops
WHERE calendar_date IS NOT NULL AND timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL
GROUP BY dataset, timetable_hr
"""

LATENESS_HISTOGRAM = f"""
WITH span AS (
    SELECT CASE WHEN min(lateness_minutes) = max(lateness_minutes) THEN 0.5 ELSE 0 END AS margin,
           min(lateness_minutes)::DECIMAL - margin AS low, max(lateness_minutes)::DECIMAL + margin AS high
    FROM {COMPLETE_CALLS} HAVING count(*) > 0),
bins AS (
    SELECT bin, low + (bin - 1) * (high - low) * 0.025 AS bin_low, low + bin * (high - low) * 0.025 AS bin_high
    FROM (SELECT *, unnest(range(1, 41))::INT AS bin FROM span))
SELECT bin, bin_low::DOUBLE AS bin_low, bin_high::DOUBLE AS bin_high, count(lateness_minutes) AS records
FROM bins LEFT JOIN {COMPLETE_CALLS}
  ON lateness_minutes::DECIMAL >= bin_low AND (lateness_minutes::DECIMAL < bin_high OR bin = 40)
GROUP BY ALL
"""

LATENESS_DENSITY = f"""
WITH calls AS (
    SELECT lateness_minutes AS value, min(value) OVER () AS low, max(value) OVER () AS high, count(*) OVER () AS n,
           stddev_samp(value) OVER () * pow(n, -0.2) AS h
    FROM {COMPLETE_CALLS}),
curve AS (
    SELECT point, low + (point - 1) * (high - low) / 199 AS x, n * (high - low) / 40 AS area,
           avg(exp(-0.5 * pow((low + (point - 1) * (high - low) / 199 - value) / h, 2)) / h / sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(1, 201))::INT AS point FROM calls WHERE low < high) GROUP BY ALL)
SELECT point, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, density * area AS scaled_count
FROM curve
"""

"""DuckDB SQL for the results of :mod:`timepoint.plans.preparation`."""

from timepoint import schemas
from timepoint.plans.shared_sql import (
    CALENDAR_FEATURES,
    CSV_CELLS,
    DECIMAL_PATTERN,
    RECORDS,
    bucket,
    cap_minutes,
    cleaned_records,
)

_CELL_PARSERS = {
    "string": "{cell}",
    "int": "CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN try_cast({cell} AS INT) END",
    "bigint": "CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN try_cast({cell} AS BIGINT) END",
    "double": f"""CASE WHEN regexp_full_match({{cell}}, ' *{DECIMAL_PATTERN} *') AND isfinite(try_cast({{cell}} AS DOUBLE))
                  THEN try_cast({{cell}} AS DOUBLE) END""",
    "date": """CASE WHEN regexp_full_match({cell}, '[0-9][0-9]/.../[0-9][0-9]')
               THEN try_strptime({cell}[:7] || '20' || {cell}[8:], '%d/%b/%Y')::DATE END""",
}
_TYPED_CELLS = ", ".join(
    f"{_CELL_PARSERS[field.dataType.simpleString()].format(cell=f'cells[{position}]')} AS {field.name}"
    for position, field in enumerate(schemas.RAW_STOP_RECORDS, start=1)
)

TYPED_DELIVERIES = f"SELECT {_TYPED_CELLS}, dataset FROM {CSV_CELLS}"

PREPARED_RECORDS = f"""
SELECT calendar_date, timetable_time, route, route_variant, direction, transit_stop, transit_stop_sequence,
       suburb, depot, bus_configuration, seated_capacity, standing_capacity, total_capacity, capacity_bucket,
       dataset, {CALENDAR_FEATURES}, lateness_minutes, {bucket("lateness_minutes")} AS lateness_bucket,
       actual_time, dayofweek(calendar_date)::INT AS day_of_week,
       hour(timetable_time)::INT AS timetable_hr, minute(timetable_time)::INT AS timetable_min
FROM {RECORDS} WHERE reported
"""

CORRECTED_RECORDS = f"""
SELECT * EXCLUDE (delay, corrected, day) REPLACE (
           corrected AS lateness_minutes, {bucket("corrected")} AS lateness_bucket, day AS day_of_week,
           CASE WHEN day >= 5 THEN 1 ELSE 0 END AS is_weekend, timetable_time + to_minutes(delay) AS actual_time,
           sin(2 * 3.14159::DOUBLE * day / 7) AS day_of_week_sin, cos(2 * 3.14159::DOUBLE * day / 7) AS day_of_week_cos)
FROM (SELECT *, (date_diff('minute', timetable_time, actual_time) + 2160) % 1440 - 720 AS delay,
             {cap_minutes("delay")} AS corrected, (isodow(calendar_date) - 1)::INT AS day
      FROM ({PREPARED_RECORDS}))
"""

_SUMMARY = f"""
SELECT 'total' AS section, 'all' AS label, count(*) AS records FROM features
UNION ALL SELECT 'bucket', {bucket("lateness_minutes")}, count(*) FROM features GROUP BY 2
UNION ALL SELECT 'dataset', dataset, count(*) FROM features GROUP BY 2
"""

RECORD_SUMMARY = f"WITH features AS ({PREPARED_RECORDS}) {_SUMMARY}"

FEATURE_TABLE_SUMMARY = f"""
WITH features AS (SELECT * FROM {cleaned_records(f"({TYPED_DELIVERIES})")} WHERE reported) {_SUMMARY}
"""

FEATURE_TABLE_BY_DATE = f"""
SELECT dataset, calendar_date, count(*) AS records, count(lateness_minutes) AS timed,
       avg(lateness_minutes) AS avg_lateness
FROM {RECORDS} WHERE reported GROUP BY ALL
"""

REGRESSION_INPUTS = """
SELECT row_id, calendar_date, timetable_time, route_variant, direction, transit_stop_sequence, suburb,
       bus_configuration, seated_capacity, standing_capacity, lateness_minutes
FROM labelled_stops
"""

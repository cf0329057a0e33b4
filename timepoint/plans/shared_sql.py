"""DuckDB subqueries and expressions shared across the SQL query modules."""

from timepoint import schemas

CLOCK_PATTERN = "' *([01][0-9]|2[0-3]):[0-5][0-9] *'"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def cleaned(column: str) -> str:
    """Return a select-list item that trims and lowercases the column."""
    return f"lower(trim({column}, ' ')) AS {column}"


def clock_time(column: str) -> str:
    """Return an expression that parses an ``HH:mm`` string into a timestamp on the service date."""
    return f"calendar_date + try_cast(CASE WHEN regexp_full_match({column}, {CLOCK_PATTERN}) THEN trim({column}) END AS TIME)"


def cap_minutes(minutes: str) -> str:
    """Return an expression that clamps ``minutes`` to the range [-60, 60]."""
    return f"CASE WHEN {minutes} < -60 THEN -60 WHEN {minutes} > 60 THEN 60 ELSE {minutes} END::DOUBLE"


def bucket(minutes: str) -> str:
    """Return an expression that maps ``minutes`` to its lateness bucket label."""
    return f"""CASE WHEN {minutes} <= -1 THEN 'Early' WHEN {minutes} <= 1 THEN 'On Time'
        WHEN {minutes} <= 5 THEN '1–5 min Late' WHEN {minutes} <= 15 THEN '5–15 min Late'
        WHEN {minutes} <= 30 THEN '15–30 min Late' WHEN {minutes} > 30 THEN '30+ min Late' ELSE 'Unknown' END"""


CALENDAR_FEATURES = """
    CASE WHEN dayofweek(calendar_date) IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
    sin(2 * 3.14159::DOUBLE * hour(timetable_time) / 24) AS timetable_hr_sin,
    cos(2 * 3.14159::DOUBLE * hour(timetable_time) / 24) AS timetable_hr_cos,
    sin(2 * 3.14159::DOUBLE * minute(timetable_time) / 60) AS timetable_min_sin,
    cos(2 * 3.14159::DOUBLE * minute(timetable_time) / 60) AS timetable_min_cos,
    sin(2 * 3.14159::DOUBLE * dayofweek(calendar_date) / 7) AS day_of_week_sin,
    cos(2 * 3.14159::DOUBLE * dayofweek(calendar_date) / 7) AS day_of_week_cos"""

_TEXT_COLUMNS = (
    "route",
    "route_variant",
    "direction",
    "trip_code",
    "vehicletrip",
    "suburb",
    "depot",
    "bus_configuration",
    "time_period",
    "capacity_bucket",
)


def cleaned_records(source: str) -> str:
    """Return a subquery that normalises text columns, parses timestamps and derives lateness where possible."""
    return f"""(
        SELECT *, date_diff('minute', timetable_time, actual_time)::DOUBLE AS delay,
               {cap_minutes("delay")} AS lateness_minutes
        FROM (SELECT * REPLACE ({", ".join(map(cleaned, _TEXT_COLUMNS))},
                                {clock_time("timetable_time")} AS timetable_time,
                                {clock_time("actual_time")} AS actual_time),
                     raw.actual_time IS NOT NULL AS reported
              FROM {source} raw))"""


RECORDS = cleaned_records("stop_records")
TIMED_RECORDS = f"(SELECT * FROM {RECORDS} WHERE delay IS NOT NULL)"

CSV_CELLS = """(
    SELECT dataset, list_transform(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                                   lambda cell: nullif(trim(cell, '"'), '')) AS cells
    FROM stop_csv_lines WHERE line_no <> 1 AND regexp_matches(line_text, '\\S'))"""

COMPLETE_CALLS = f"""(
    SELECT * FROM labelled_stops
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in schemas.LABELLED_STOPS.names)})"""


def observations(source: str) -> str:
    """Return a subquery of the stop events eligible for time series, with their item ID and time slot."""
    return f"""(
        SELECT *, route_variant || '_' || suburb AS item_id, time_bucket(INTERVAL 15 MINUTE, timetable_time) AS slot
        FROM {source}
        WHERE item_id IS NOT NULL AND timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL
          AND seated_capacity IS NOT NULL AND standing_capacity IS NOT NULL)"""


def observed_slots(source: str) -> str:
    """Return a subquery of mean lateness per item and observed slot."""
    return f"""(
        SELECT item_id, slot, count(*) AS records, avg(lateness_minutes) AS value,
               count(DISTINCT dataset)::INT AS datasets
        FROM {observations(source)} GROUP BY ALL)"""


def filled_slots(source: str) -> str:
    """Return a subquery that forward-fills missing slots for items with at least 10 observed slots."""
    return f"""(
        WITH seen AS {observed_slots(source)},
        grid AS (SELECT item_id, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
                 FROM seen GROUP BY item_id HAVING count(*) >= 10)
        SELECT grid.item_id, grid.slot, value, CASE WHEN grid.slot = seen.slot THEN records ELSE 0 END AS records,
               grid.slot = seen.slot AS observed
        FROM grid ASOF JOIN seen ON grid.item_id = seen.item_id AND grid.slot >= seen.slot)"""


FORECAST_QUANTILES = """
    quantile_cont(value, 0.1) AS q10, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.9) AS q90"""


def latest_contexts(source: str) -> str:
    """Return a subquery of quantiles over each item's last 48 slots, after forward-filling."""
    return f"""(
        SELECT item_id, max(slot) AS last_slot, count(*)::INT AS context_length, {FORECAST_QUANTILES}
        FROM (SELECT * FROM {filled_slots(source)}
              QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY slot DESC) <= 48)
        GROUP BY item_id)"""


DEDUPLICATED_SERIES = """(
    SELECT *, start::TIMESTAMP AS start_time, len(target) AS n FROM packed_series
    QUALIFY row_id = min(row_id) OVER (PARTITION BY item_id))"""

PARSED_TEXT = f"""(
    SELECT row_id, item_id,
           CASE WHEN regexp_full_match(start, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                THEN try_strptime(start, '%Y-%m-%d %H:%M:%S') END AS start_time,
           CASE WHEN regexp_full_match(target, ' *\\[( *| *{DECIMAL_PATTERN} *(, *{DECIMAL_PATTERN} *)*)\\] *')
                 AND len([n FOR n IN regexp_extract_all(target, '{DECIMAL_PATTERN}')
                            IF isfinite(try_cast(n AS DOUBLE)) IS NOT TRUE]) = 0
                THEN try_cast(regexp_extract_all(target, '{DECIMAL_PATTERN}') AS DOUBLE[]) END AS target
    FROM series_text)"""

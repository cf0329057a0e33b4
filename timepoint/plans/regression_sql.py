"""DuckDB SQL for the encoders of :mod:`timepoint.plans.regression`. Model fitting cannot be expressed in SQL."""

from timepoint.plans.shared_sql import CALENDAR_FEATURES

_ONEHOT_COLUMNS = ["direction", "bus_configuration", "route_variant", "suburb"]
_SCALED_COLUMNS = [
    "seated_capacity",
    "standing_capacity",
    "is_weekend",
    "timetable_hr_sin",
    "timetable_hr_cos",
    "timetable_min_sin",
    "timetable_min_cos",
    "day_of_week_sin",
    "day_of_week_cos",
]

_ENCODERS = f"""
WITH usable AS (
    SELECT *, {CALENDAR_FEATURES}, dataset <> 'new_year' AS training FROM labelled_stops
    WHERE lateness_minutes IS NOT NULL AND calendar_date IS NOT NULL AND timetable_time IS NOT NULL
      AND transit_stop_sequence IS NOT NULL AND seated_capacity IS NOT NULL AND standing_capacity IS NOT NULL),
texts AS (
    SELECT row_id, training, unnest(range(4)) AS block, unnest({_ONEHOT_COLUMNS}) AS name,
           unnest([{", ".join(_ONEHOT_COLUMNS)}]) AS level
    FROM usable),
numbers AS (
    SELECT row_id, training, unnest({_SCALED_COLUMNS}) AS name, unnest([{", ".join(_SCALED_COLUMNS)}]) AS value FROM usable),
indicators AS (
    SELECT *, row_number() OVER (ORDER BY block, level NULLS LAST) - 1 AS position
    FROM (SELECT block, name, level, count(*) AS records FROM texts WHERE training GROUP BY block, name, level
          QUALIFY row_number() OVER (PARTITION BY block ORDER BY level NULLS LAST) > 1)),
scalers AS (
    SELECT name, (SELECT count(*) FROM indicators) + 1 + place AS position, count(value) AS records,
           avg(value) AS centre, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
    FROM (SELECT unnest(range(9)) AS place, unnest({_SCALED_COLUMNS}) AS name)
    LEFT JOIN (SELECT * FROM numbers WHERE training) USING (name) GROUP BY name, place)"""

ENCODED_FEATURES = f"""{_ENCODERS}
SELECT position::INT AS position, 'onehot__' || name || '_' || coalesce(level, 'nan') AS feature, records,
       NULL::DOUBLE AS centre, NULL::DOUBLE AS spread
FROM indicators
UNION ALL
SELECT (SELECT count(*) FROM indicators)::INT, 'ordinal__transit_stop_sequence', count(*), NULL, NULL
FROM usable WHERE training
UNION ALL
SELECT position::INT, 'scaler__' || name, records, centre, spread FROM scalers
"""

DESIGN_MATRIX = f"""{_ENCODERS},
codes AS (
    SELECT transit_stop_sequence, row_number() OVER (ORDER BY transit_stop_sequence) - 1 AS code
    FROM usable WHERE training GROUP BY transit_stop_sequence),
entries AS (
    SELECT row_id, position, 1::DOUBLE AS value
    FROM texts JOIN indicators ON texts.name = indicators.name AND texts.level IS NOT DISTINCT FROM indicators.level
    UNION ALL
    SELECT row_id, (SELECT count(*) FROM indicators), coalesce(code, -1)
    FROM usable LEFT JOIN codes USING (transit_stop_sequence)
    UNION ALL
    SELECT row_id, position, (value - centre) / spread FROM numbers JOIN scalers USING (name))
SELECT row_id, CASE WHEN training THEN 'train' ELSE 'test' END AS split, lateness_minutes AS label,
       (SELECT count(*) + 10 FROM indicators)::INT AS width, list(position::INT ORDER BY position) AS positions,
       list(value ORDER BY position) AS feature_values
FROM usable JOIN entries USING (row_id) GROUP BY row_id, training, lateness_minutes
"""

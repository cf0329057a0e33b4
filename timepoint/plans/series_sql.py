"""DuckDB SQL equivalents of the queries in :mod:`timepoint.plans.series`."""

from timepoint.plans.shared_sql import (
    DEDUPLICATED_SERIES,
    PARSED_TEXT,
    filled_slots,
    observations,
    observed_slots,
)

MERGED_SLOTS = f"SELECT * FROM {observed_slots('labelled_stops')}"

FILLED_SLOTS = f"SELECT * FROM {filled_slots('labelled_stops')}"

SERIES_DATASET = f"""
SELECT item_id, strftime(min(slot), '%Y-%m-%d %H:%M:%S') AS start, list(value ORDER BY slot) AS target,
       '15min' AS freq,
       CASE WHEN epoch(min(slot)) <= quantile_cont(epoch(min(slot)), 0.8) OVER () + 0.001
            THEN 'train' ELSE 'test' END AS split
FROM ({FILLED_SLOTS}) GROUP BY item_id
"""

SORTED_OBSERVATIONS = f"""
SELECT row_number() OVER (ORDER BY item_id, timetable_time, row_id) AS position, item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY timetable_time, row_id) AS item_position,
       row_id, timetable_time, lateness_minutes
FROM {observations("labelled_stops")}
"""

_SLOT_GAPS = f"""(
    SELECT *, date_diff('minute', lag(slot) OVER (PARTITION BY item_id ORDER BY slot), slot) AS gap
    FROM ({MERGED_SLOTS}))"""

SERIES_SEGMENTS = f"""
WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1440) OVER (PARTITION BY item_id ORDER BY slot) AS segment
    FROM {_SLOT_GAPS}),
spans AS (
    SELECT item_id, segment, min(slot) AS start_time, max(slot) AS end_time, count(*) AS observed_slots
    FROM numbered GROUP BY ALL)
SELECT item_id, segment::INT AS segment, start_time, observed_slots::INT AS observed_slots,
       list(value ORDER BY slot) AS target
FROM spans JOIN ({FILLED_SLOTS}) USING (item_id) WHERE slot BETWEEN start_time AND end_time GROUP BY ALL
"""

SERIES_GAPS = f"""
SELECT item_id, sum(records)::BIGINT AS records, count(*) AS observed_slots, observed_slots >= 10 AS eligible,
       min(slot) AS first_slot, max(slot) AS last_slot,
       date_diff('minute', first_slot, last_slot) // 15 + 1 AS total_slots,
       1 - observed_slots / total_slots AS filled_share, coalesce(max(gap) // 15 - 1, 0) AS longest_gap
FROM {_SLOT_GAPS} GROUP BY item_id
"""

PARSED_SERIES = f"""
SELECT *, len(target)::INT AS n_values,
       CASE WHEN item_id IS NULL THEN 'no_item' WHEN start_time IS NULL THEN 'bad_start'
            WHEN target IS NULL THEN 'bad_target' WHEN n_values = 0 THEN 'empty' ELSE 'ok' END AS status
FROM {PARSED_TEXT}
"""

UNPACKED_SERIES = f"""
SELECT item_id, position::INT AS position, start_time + position * INTERVAL 15 MINUTE AS slot, value
FROM (SELECT item_id, start_time, unnest(range(n)) AS position, unnest(target) AS value FROM {DEDUPLICATED_SERIES})
"""

START_SPLIT = f"""
SELECT item_id, start,
       CASE WHEN epoch(start_time) <= quantile_cont(epoch(start_time), 0.8) OVER () + 0.001
            THEN 'train' ELSE 'test' END AS split
FROM {DEDUPLICATED_SERIES}
"""

FIRST_CONTEXTS = f"""
SELECT (row_number() OVER (ORDER BY item_id))::INT AS position, item_id, n::INT AS n_values,
       target[greatest(n - 47, 1):] AS context
FROM {DEDUPLICATED_SERIES} QUALIFY position <= 10
"""

TRAINING_WINDOWS = f"""
SELECT item_id, cut::INT AS cut, target[greatest(cut - 95, 1):cut] AS past, target[cut + 1:cut + 12] AS future
FROM (SELECT *, unnest(generate_series(60, n - 12, 12)) AS cut FROM {DEDUPLICATED_SERIES})
"""

BACKTEST_WINDOWS = f"""
SELECT item_id, 0 AS roll, start_time + (n - 12) * INTERVAL 15 MINUTE AS forecast_start,
       target[:n - 12] AS history, target[n - 11:] AS actual
FROM {DEDUPLICATED_SERIES} WHERE n > 12
"""

AUTOCORRELATION = f"""
WITH centred AS (
    SELECT item_id, position, value - avg(value) OVER item AS x FROM ({UNPACKED_SERIES})
    WINDOW item AS (PARTITION BY item_id) QUALIFY min(value) OVER item < max(value) OVER item),
products AS (
    SELECT a.item_id, lag, sum(a.x * b.x) AS product
    FROM (SELECT *, unnest([0, 1, 4, 12, 48, 96, 672]) AS lag FROM centred) a
    JOIN centred b ON a.item_id = b.item_id AND b.position = a.position + lag GROUP BY ALL)
SELECT a.lag, count(*) AS n_items, avg(a.product / b.product) AS avg_r, stddev_samp(a.product / b.product) AS sd_r
FROM products a JOIN products b USING (item_id) WHERE a.lag > 0 AND b.lag = 0 GROUP BY a.lag
"""

"""DuckDB SQL for the results of :mod:`timepoint.plans.forecasts` that involve no training."""

from timepoint.plans.series_sql import BACKTEST_WINDOWS
from timepoint.plans.shared_sql import (
    DEDUPLICATED_SERIES,
    PARSED_TEXT,
    FORECAST_QUANTILES,
    TIMED_RECORDS,
    latest_contexts,
)

_STEPS = "unnest(range(1, 13))::INT AS step"

ZERO_SHOT_FORECASTS = f"""
SELECT row_id, item_id, {_STEPS}, {FORECAST_QUANTILES}
FROM (SELECT row_id, item_id, unnest(target[greatest(len(target) - 47, 1):]) AS value
      FROM {PARSED_TEXT} WHERE item_id IS NOT NULL)
GROUP BY row_id, item_id
"""

BUILT_SERIES_FORECASTS = (
    f"SELECT item_id, {_STEPS}, q10, q50, q90 FROM {latest_contexts('labelled_stops')}"
)

NEXT_CALLS = f"""
WITH context AS (
    SELECT (1 - row_number() OVER (ORDER BY timetable_time DESC, row_id DESC))::INT AS step, row_id,
           (lateness_minutes - avg(lateness_minutes) OVER ())
               / coalesce(nullif(stddev_pop(lateness_minutes) OVER (), 0), 1) AS z,
           lateness_minutes AS minutes
    FROM labelled_stops WHERE timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL QUALIFY step > -96)
SELECT * FROM context
UNION ALL SELECT {_STEPS}, NULL, avg(z), avg(minutes) FROM context HAVING count(*) > 0
"""

FORECASTS_FROM_RECORDS = f"""
SELECT item_id, step, last_slot + step * INTERVAL 15 MINUTE AS slot, q10, q50, q90
FROM (SELECT *, {_STEPS} FROM {latest_contexts(TIMED_RECORDS)})
"""

BASELINE_ERRORS = f"""
WITH origins AS (
    SELECT *, n - 96 + 12 * roll AS known, list_median(target[greatest(known - 47, 1):known]) AS context_median
    FROM (SELECT *, unnest(range(8))::INT AS roll FROM {DEDUPLICATED_SERIES} WHERE n > 96)),
steps AS (
    SELECT item_id, roll, target[known + step] AS actual, target[known] AS last_value, context_median,
           target[CASE WHEN known + step > 96 THEN known + step - 96 ELSE known END] AS seasonal
    FROM (SELECT *, {_STEPS} FROM origins))
SELECT method, roll, count(DISTINCT item_id) AS n_items, avg(abs(actual - forecast)) AS mae,
       sqrt(avg(pow(actual - forecast, 2))) AS rmse
FROM steps UNPIVOT (forecast FOR method IN (last_value, context_median, seasonal)) GROUP BY ALL
"""

ZERO_SHOT_SCORES = f"""
WITH datasets(dataset, rolls) AS (VALUES ('last_three_hours', 1), ('last_day', 8)),
origins AS (
    SELECT dataset, item_id, target, n - 12 * unnest(range(1, rolls + 1)) AS known
    FROM datasets JOIN {DEDUPLICATED_SERIES} ON n > 12 * rolls),
forecasts AS (
    SELECT dataset, item_id, known, target[known + 1:known + 12] AS actuals,
           list_aggregate(target[greatest(known - 95, 1):known], 'quantile_cont', [0.1, 0.5, 0.9]) AS q,
           list_avg(list_transform(range(season + 1, known + 1),
                                   lambda t: abs(target[t] - target[t - season]))) AS naive_error
    FROM (SELECT *, CASE WHEN known > 96 THEN 96 ELSE 1 END AS season FROM origins)),
points AS (
    SELECT *, unnest([0.1, 0.5, 0.9])::DOUBLE AS level, actual - unnest(q) AS e
    FROM (SELECT *, unnest(actuals) AS actual FROM forecasts))
SELECT dataset, 'zero_shot' AS model, count(DISTINCT item_id) AS n_items,
       avg(abs(actual - q[2]) / nullif(naive_error, 0)) AS mase,
       2 * sum(greatest(level * e, (level - 1) * e)) / nullif(sum(abs(actual)), 0) AS wql
FROM datasets LEFT JOIN points USING (dataset) GROUP BY dataset
"""

_PATH_VALUES = f"""(
    SELECT model, item_id, {_STEPS}, unnest(path_values) AS value FROM (SELECT DISTINCT * FROM forecast_paths))"""

PATH_QUANTILES = f"""
SELECT model, item_id, step, count(*)::INT AS paths, avg(value) AS mean, {FORECAST_QUANTILES}
FROM {_PATH_VALUES} GROUP BY ALL
"""

_POINTS = f"""(
    SELECT forecasts.*, actual[step] AS actual
    FROM ({PATH_QUANTILES}) forecasts JOIN ({BACKTEST_WINDOWS}) USING (item_id))"""

MASE_BY_ITEM = f"""
WITH naive AS (
    SELECT item_id, season,
           list_avg(list_transform(range(season + 1, len(history) + 1),
                                   lambda t: abs(history[t] - history[t - season]))) AS naive_error
    FROM (SELECT *, CASE WHEN len(history) > 96 THEN 96 ELSE 1 END AS season FROM ({BACKTEST_WINDOWS})))
SELECT model, item_id, season, avg(abs(actual - q50)) AS mae, naive_error, mae / nullif(naive_error, 0) AS mase
FROM {_POINTS} JOIN naive USING (item_id) GROUP BY model, item_id, season, naive_error
"""

LOSS_BY_LEVEL = f"""
WITH deciles AS (
    SELECT model, item_id, step, unnest(range(10, 100, 10))::INT AS level_pct,
           unnest(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS forecast
    FROM {_PATH_VALUES} GROUP BY model, item_id, step),
errors AS (
    SELECT model, level_pct, level_pct / 100 AS level, actual[step] AS truth, truth - forecast AS e
    FROM deciles JOIN ({BACKTEST_WINDOWS}) USING (item_id))
SELECT model, level_pct, count(*) AS points, sum(greatest(level * e, (level - 1) * e)) AS loss,
       2 * loss / nullif(sum(abs(truth)), 0) AS wql, avg((e <= 1e-9)::INT) AS below_share
FROM errors GROUP BY model, level_pct
"""

MODEL_SCORES = f"""
SELECT model, count(*) AS n_items, count(*) - count(mase) AS n_unscaled, avg(mase) AS mase, any_value(wql) AS wql
FROM ({MASE_BY_ITEM}) JOIN (SELECT model, avg(wql) AS wql FROM ({LOSS_BY_LEVEL}) GROUP BY model) USING (model)
GROUP BY model
"""

ERROR_BY_STEP = f"""
SELECT model, step, count(*) AS n_items, avg(actual - q50) AS bias, avg(abs(actual - q50)) AS mae,
       avg(q90 - q10) AS band_width, avg((actual BETWEEN q10 - 1e-9 AND q90 + 1e-9)::INT) AS coverage
FROM {_POINTS} GROUP BY ALL
"""

FINE_TUNING_GAIN = f"""
WITH errors AS (SELECT model, item_id, step, abs(actual - q50) AS error FROM {_POINTS}),
pairs AS (
    SELECT step, a.error - b.error AS gain FROM errors a JOIN errors b USING (item_id, step)
    WHERE a.model = 'pretrained' AND b.model = 'fine_tuned')
SELECT step, count(*) AS n_items, avg(gain) AS avg_gain, avg((gain > 1e-9)::INT) AS win_share,
       avg_gain / nullif(stddev_samp(gain) / sqrt(n_items), 0) AS t_statistic
FROM pairs GROUP BY step
"""

"""DuckDB SQL equivalents of the final output of the streaming queries in :mod:`timepoint.plans.streams`."""

from timepoint.plans.preparation_sql import PREPARED_RECORDS, TYPED_DELIVERIES
from timepoint.plans.shared_sql import (
    TIMED_RECORDS,
    bucket,
    cleaned_records,
    latest_contexts,
)

FEATURE_TABLE = f"SELECT * EXCLUDE (actual_time, day_of_week, timetable_hr, timetable_min) FROM ({PREPARED_RECORDS})"

BUCKET_COUNTS = f"""
SELECT dataset, {bucket("lateness_minutes")} AS lateness_bucket, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM {cleaned_records(f"({TYPED_DELIVERIES})")} WHERE reported GROUP BY 1, 2
"""

ROUTE_SLOTS = f"""
SELECT route, time_bucket(INTERVAL 15 MINUTE, timetable_time) AS slot, count(*) AS records,
       avg(lateness_minutes) AS avg_lateness, max(lateness_minutes) AS max_lateness,
       count(*) FILTER (lateness_minutes > 1) AS late_records
FROM {TIMED_RECORDS} GROUP BY ALL
"""

LATEST_FORECASTS = f"SELECT * FROM {latest_contexts('labelled_stops')}"

"""DuckDB reference queries for the final output of the monitoring streams."""

from annals.trips_sql import IS_NOOP_UPDATE, UPSERTS

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', make_timestamp(ts_ms * 1000)) AS window_start, count(*) AS event_count,
       count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes,
       event_count - creates - updates - deletes AS other_ops,
       count(*) FILTER (op IN ('c', 'u') AND after.trip_id IS NULL) AS missing_keys,
       count(*) FILTER ({IS_NOOP_UPDATE}) AS no_change,
       missing_keys + no_change > 0 AS alert
FROM trip_changes WHERE ts_ms IS NOT NULL GROUP BY window_start"""

EDIT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY trip_id ORDER BY ts_ms) AS gap
    FROM ({UPSERTS})),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000) OVER (PARTITION BY trip_id ORDER BY ts_ms)
        AS number
    FROM gaps)
SELECT trip_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS event_count
FROM numbered GROUP BY trip_id, number"""

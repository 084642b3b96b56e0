"""DuckDB reference query for the multi-source run."""

from annals.plans.bronze_sql import PARSED_MESSAGES
from annals.plans.capture_sql import ADJUSTMENT_EVENTS
from annals.trips_sql import (
    HISTORY_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_COLUMNS,
    UPSERTS,
    batchwise_versions,
    format_columns,
    newest,
)

_FIRST_BATCH_ID = "(SELECT min(batch_id) FROM trip_changes)"

# Feed batch ids are doubled so that a batch from another source can be ordered after each one.
MULTI_SOURCE_HISTORY = f"""
WITH trip_history AS (
    SELECT {TRIP_COLUMNS}, true AS is_current FROM ({newest(f"{UPSERTS} AND batch_id = {_FIRST_BATCH_ID}")})),
events AS (
    SELECT 'feed' AS source, 1 AS precedence, change_id AS source_id,
           2 * batch_id::HUGEINT AS batch_id, ts_ms, {TRIP_COLUMNS}
    FROM ({UPSERTS})
    UNION ALL
    SELECT 'adjustment', 3, adjustment_id, 2 * {_FIRST_BATCH_ID}::HUGEINT + 1, ts_ms,
           trip_id, {TIMESTAMP_COLUMNS}, {format_columns(TRACKED_COLUMNS, "after_{0}")}
    FROM ({ADJUSTMENT_EVENTS})
    UNION ALL
    SELECT 'message', 2, message_id, 1::HUGEINT << 70, ts_ms, {format_columns(TRIP_COLUMNS, "after_{0}")}
    FROM ({PARSED_MESSAGES})
    WHERE op IN ('c', 'u') AND after_trip_id IS NOT NULL AND ts_ms IS NOT NULL),
changes AS MATERIALIZED (
    SELECT *, [precedence, source_id] AS change_id, make_timestamp(ts_ms * 1000) AS changed_at
    FROM events)
SELECT source, source_id, {HISTORY_COLUMNS} FROM ({batchwise_versions("FROM changes")})"""

"""DuckDB reference query for the silver job."""

from annals.trips_sql import SOURCE_COLUMNS, format_columns

FLAT_AFTER_IMAGES = f"""
SELECT after.trip_id, {format_columns(SOURCE_COLUMNS, "after.{0}")}, ts_ms / 1000 AS event_ts
FROM trip_changes WHERE op IN ('c', 'u')"""

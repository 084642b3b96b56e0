"""DuckDB reference queries for the final output of the ingestion streams."""

from annals.plans.bronze_sql import INGESTED_EVENTS, PARSED_MESSAGES
from annals.trips_sql import SOURCE_COLUMNS, format_columns

SILVER_MESSAGES = f"""
SELECT message_id, {format_columns(f"trip_id, {SOURCE_COLUMNS}", "after_{0} AS {0}")}, ts_ms / 1000 AS event_ts
FROM ({PARSED_MESSAGES}) WHERE op IN ('c', 'u')"""

DISTINCT_EVENTS = (
    f"SELECT DISTINCT * EXCLUDE (change_id, batch_id) FROM ({INGESTED_EVENTS})"
)

"""DuckDB reference queries for the identity resolution jobs."""

from annals.trips_sql import (
    HISTORY_COLUMNS,
    TRACKED_COLUMNS,
    UPSERTS,
    timeline_versions,
)


def _groups(condition: str) -> str:
    return f"""
    WITH RECURSIVE links AS (
        SELECT before.trip_id AS a, after.trip_id AS b FROM trip_changes
        WHERE {condition} AND a != '' AND b != '' AND a != b),
    both_ways AS (FROM links UNION SELECT b, a FROM links),
    reached(trip_id, other) AS (
        SELECT a, a FROM both_ways
        UNION
        SELECT trip_id, b FROM reached JOIN both_ways ON other = a)
    SELECT trip_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY trip_id"""


IDENTITY_GROUPS = _groups("op = 'u'")

HISTORY_ACROSS_KEYS = f"""
WITH grouped AS (
    SELECT e.*, coalesce(g.group_id, e.trip_id) AS group_id
    FROM ({UPSERTS}) e LEFT JOIN ({_groups("op = 'u' AND ts_ms IS NOT NULL")}) g USING (trip_id))
SELECT group_id, {HISTORY_COLUMNS}
FROM ({timeline_versions("FROM grouped", key="group_id", tracked=f"trip_id, {TRACKED_COLUMNS}")})"""

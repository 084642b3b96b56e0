"""DuckDB reference SQL for the rows remaining in each layer after an erasure."""

from annals.trips_sql import HISTORY_COLUMNS, KEYED_TRIPS, ZIPS_AS_STRINGS

REMAINING_ROWS = f"""
WITH RECURSIVE links AS (
    SELECT before.trip_id AS a, after.trip_id AS b FROM trip_changes
    WHERE op = 'u' AND a != '' AND b != ''),
both_ways AS (FROM links UNION SELECT b, a FROM links),
erased(key) AS (
    SELECT trip_id FROM erasure_requests WHERE trip_id != ''
    UNION SELECT b FROM erased JOIN both_ways ON key = a),
events AS (
    FROM trip_changes ANTI JOIN erased x ON x.key = before.trip_id
    ANTI JOIN erased y ON y.key = after.trip_id),
layers AS (
    SELECT 'fact' AS layer, {ZIPS_AS_STRINGS} FROM ({KEYED_TRIPS})
    UNION ALL BY NAME SELECT 'bronze' AS layer, change_id, after.* FROM events
    UNION ALL BY NAME SELECT 'silver' AS layer, after.* FROM events WHERE op IN ('c', 'u')
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM trip_history)
SELECT layer, change_id, {HISTORY_COLUMNS} FROM layers ANTI JOIN erased ON key = trip_id"""

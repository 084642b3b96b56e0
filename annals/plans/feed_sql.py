"""DuckDB reference queries for the change feed reports."""

from annals.trips_sql import (
    EVENTS_WITH_DELETES,
    IS_NOOP_UPDATE,
    TIMESTAMP_COLUMNS,
    UPSERTS,
    VALUE_COLUMNS,
    null_safe_equals,
    format_columns,
    flat,
    latest_as_of_each_batch,
)

_UPDATES = """
SELECT DISTINCT * FROM trip_changes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL"""

NOOP_EVENTS = f"""
SELECT DISTINCT change_id, batch_id, op, ts_ms, after.trip_id,
       NOT {null_safe_equals("before", "after", TIMESTAMP_COLUMNS)} AS times_changed
FROM trip_changes WHERE {IS_NOOP_UPDATE}"""


def _column_changes_sql(columns: str, value_type: str) -> str:
    template = f"""
    SELECT change_id, '{{0}}' AS column_name, after.trip_id, ts_ms,
        CASE WHEN before.{{0}} IS NULL THEN 'set' WHEN after.{{0}} IS NULL THEN 'cleared'
             ELSE 'changed' END AS kind,
        before.{{0}} AS old_{value_type}, after.{{0}} AS new_{value_type}
    FROM updates WHERE before.{{0}} IS DISTINCT FROM after.{{0}}"""
    return format_columns(columns, template, " UNION ALL BY NAME ")


COLUMN_CHANGES = f"""
WITH updates AS ({_UPDATES})
{_column_changes_sql("fare_amount, trip_distance", "number")}
UNION ALL BY NAME
{_column_changes_sql("pickup_zip, dropoff_zip", "text")}"""

ZIP_FLOWS = f"""
WITH updates AS ({_UPDATES}),
sides(side, from_zip, to_zip, trip_id) AS (
    SELECT 'pickup', before.pickup_zip, after.pickup_zip, after.trip_id FROM updates
    UNION ALL
    SELECT 'dropoff', before.dropoff_zip, after.dropoff_zip, after.trip_id FROM updates)
SELECT side, from_zip, to_zip, count(*) AS corrections, count(DISTINCT trip_id) AS trips
FROM sides WHERE from_zip IS DISTINCT FROM to_zip GROUP BY ALL"""

NET_CHANGES = f"""
WITH ends AS (
    SELECT batch_id, trip_id, max(ts_ms) AS last_ms, count(DISTINCT change_id) AS event_count,
           first(op ORDER BY ts_ms, change_id) != 'c' AS existed,
           last(op ORDER BY ts_ms, change_id) != 'd' AS remains,
           first(before ORDER BY ts_ms, change_id) AS first_image,
           last(after ORDER BY ts_ms, change_id) AS last_image
    FROM ({EVENTS_WITH_DELETES}) GROUP BY batch_id, trip_id),
net AS (
    SELECT *, if(existed, first_image, NULL) AS before, if(remains, last_image, NULL) AS after,
        CASE WHEN existed AND remains THEN 'u' WHEN existed THEN 'd' WHEN remains THEN 'c' END AS op
    FROM ends)
SELECT batch_id, trip_id, op, last_ms AS ts_ms, event_count,
       {flat("before", VALUE_COLUMNS)}, {flat("after", VALUE_COLUMNS)}
FROM net WHERE op IS NOT NULL AND NOT (op = 'u' AND {IS_NOOP_UPDATE})"""

IMAGE_BREAKS = f"""
WITH once AS (
    SELECT trip_id, op, before, after, ts_ms, min(change_id) AS change_id
    FROM ({EVENTS_WITH_DELETES}) GROUP BY ALL),
paired AS (
    SELECT *, lag(change_id) OVER trip AS previous_change_id, lag(op) OVER trip AS previous_op,
           lag(after) OVER trip AS previous
    FROM once WINDOW trip AS (PARTITION BY trip_id ORDER BY ts_ms, change_id))
SELECT change_id, trip_id, previous_change_id,
    CASE WHEN previous_op = 'd' AND op != 'c' THEN 'after_delete'
         WHEN op = 'c' AND previous_op != 'd' THEN 'created_twice'
         WHEN op != 'c' AND before IS NOT NULL AND NOT {null_safe_equals("before", "previous")}
             THEN 'mismatch' END AS problem
FROM paired WHERE previous_change_id IS NOT NULL AND problem IS NOT NULL"""

EVENT_FATES = f"""
WITH so_far AS ({latest_as_of_each_batch(UPSERTS)}),
remaining AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, batch_id ORDER BY ts_ms DESC, change_id DESC) AS place
    FROM (SELECT DISTINCT * FROM ({UPSERTS}))),
judged AS (
    SELECT e.change_id,
        CASE WHEN p.ts_ms > e.ts_ms OR (p.ts_ms = e.ts_ms AND p.change_id > e.change_id) THEN 'late'
             WHEN place > 1 THEN 'overtaken'
             WHEN p.change_id IS NULL THEN 'inserted'
             WHEN NOT {null_safe_equals("e", "p")} THEN 'replaced'
             ELSE 'unchanged' END AS fate
    FROM remaining e
    ASOF LEFT JOIN so_far p ON e.trip_id = p.trip_id AND e.batch_id > p.after_batch)
SELECT DISTINCT change_id, batch_id, after.trip_id,
       coalesce(fate, if(op IN ('c', 'u'), 'rejected', 'filtered')) AS fate
FROM trip_changes LEFT JOIN judged USING (change_id)"""

LATENESS = f"""
WITH delays AS (
    SELECT e.batch_id, greatest(p.ts_ms - e.ts_ms, 0) AS delay
    FROM ({UPSERTS}) e
    ASOF LEFT JOIN ({latest_as_of_each_batch(UPSERTS)}) p
        ON e.trip_id = p.trip_id AND e.batch_id > p.after_batch)
SELECT batch_id,
    CASE WHEN delay = 0 THEN 'on_time' WHEN delay <= 3600e3 THEN 'within_hour'
         WHEN delay <= 86400e3 THEN 'within_day' WHEN delay <= 7 * 86400e3 THEN 'within_week'
         ELSE 'over_week' END AS lateness,
    count(*) AS event_count, max(delay) AS longest_delay_ms
FROM delays GROUP BY ALL"""

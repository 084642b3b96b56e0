"""DuckDB reference queries for the capture jobs."""

from annals.trips_sql import (
    SNAPSHOT_ROWS,
    KEYED_TRIPS,
    TIMESTAMP_COLUMNS,
    TRACKED_COLUMNS,
    VALUE_COLUMNS,
    VERSION_ORDER,
    ZIPS_AS_STRINGS,
    null_safe_equals,
    format_columns,
    flat,
    millis,
)

CREATE_EVENTS = f"""
SELECT 'c' AS op, {millis("coalesce(tpep_dropoff_datetime, tpep_pickup_datetime)")} AS ts_ms,
       {flat("after")}
FROM (SELECT DISTINCT {ZIPS_AS_STRINGS} FROM ({KEYED_TRIPS})) AS after"""

_TOTAL = (
    "sum(amount::DECIMAL(24, 12)) FILTER (field_name = '{0}') OVER so_far AS total_{0}"
)
_NUMBER = "if(total_{0} IS NULL, {0}, round({0} + total_{0}::DOUBLE, 6)) AS after_{0}"
_ZIP = """CASE WHEN total_{0} IS NULL THEN {0}
    WHEN regexp_full_match({0}, '[0-9]{{1,9}}') THEN ({0}::BIGINT + total_{0}::BIGINT)::VARCHAR
    END AS after_{0}"""
_BEFORE = "if(row_number() OVER trip = 1, {0}, lag(after_{0}) OVER trip) AS before_{0}"

ADJUSTMENT_EVENTS = f"""
WITH single AS (
    SELECT * FROM trip_history WHERE is_current QUALIFY count(*) OVER (PARTITION BY trip_id) = 1),
totals AS (
    SELECT *, {format_columns(TRACKED_COLUMNS, _TOTAL)}
    FROM trip_adjustments JOIN single USING (trip_id)
    WHERE amount != 0 AND abs(amount) < 1000000
      AND (field_name IN ('fare_amount', 'trip_distance')
           OR (field_name IN ('pickup_zip', 'dropoff_zip') AND amount = floor(amount)))
    WINDOW so_far AS (PARTITION BY trip_id ORDER BY ts_ms, adjustment_id)),
adjusted AS (
    SELECT *, {format_columns("fare_amount, trip_distance", _NUMBER)}, {format_columns("pickup_zip, dropoff_zip", _ZIP)}
    FROM totals)
SELECT adjustment_id, 'u' AS op, ts_ms, trip_id, {TIMESTAMP_COLUMNS},
       {format_columns(TRACKED_COLUMNS, _BEFORE)}, {format_columns(TRACKED_COLUMNS, "after_{0}")}
FROM adjusted
WINDOW trip AS (PARTITION BY trip_id ORDER BY ts_ms, adjustment_id)"""

EXTRACT_DIFFERENCES = f"""
WITH after AS ({SNAPSHOT_ROWS}),
before AS (
    SELECT * REPLACE (
        (SELECT min(s.snapshot_ts) FROM trip_snapshots s WHERE s.snapshot_ts > after.snapshot_ts)
        AS snapshot_ts)
    FROM after)
SELECT snapshot_ts, trip_id,
    CASE WHEN before.trip_id IS NULL THEN 'c' WHEN after.trip_id IS NULL THEN 'd'
         WHEN NOT {null_safe_equals("before", "after")} THEN 'u' END AS op,
    {millis("snapshot_ts")} AS ts_ms, {flat("before", VALUE_COLUMNS)}, {flat("after", VALUE_COLUMNS)}
FROM before FULL JOIN after USING (snapshot_ts, trip_id)
WHERE snapshot_ts IS NOT NULL AND op IS NOT NULL"""

_NONEMPTY_VERSIONS = f"""
SELECT * FROM trip_history
WHERE trip_id IS NOT NULL AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
QUALIFY row_number() OVER (
    PARTITION BY trip_id, valid_from ORDER BY {format_columns(VERSION_ORDER, "{0} DESC NULLS FIRST")}) = 1"""

EVENTS_FROM_HISTORY = f"""
WITH versions AS ({_NONEMPTY_VERSIONS}),
instants(trip_id, changed_at) AS (
    SELECT trip_id, valid_from FROM versions UNION SELECT trip_id, valid_to FROM versions),
states AS (
    SELECT i.trip_id, changed_at, if(valid_to IS NULL OR valid_to > changed_at, v, NULL) AS after
    FROM instants i ASOF JOIN versions v ON i.trip_id = v.trip_id AND changed_at >= valid_from),
paired AS (
    SELECT *, lag(after) OVER (PARTITION BY trip_id ORDER BY changed_at) AS before FROM states)
SELECT changed_at, trip_id,
    CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd'
         WHEN NOT {null_safe_equals("before", "after")} THEN 'u' END AS op,
    {millis("changed_at")} AS ts_ms, {flat("before", VALUE_COLUMNS)}, {flat("after", VALUE_COLUMNS)}
FROM paired WHERE op IS NOT NULL AND NOT (before IS NULL AND after IS NULL)"""

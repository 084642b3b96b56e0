"""DuckDB reference queries for the history rebuilds."""

from annals.plans.capture_sql import EXTRACT_DIFFERENCES
from annals.trips_sql import (
    CHANGES_WITH_DELETES,
    HISTORY_COLUMNS,
    KEYED_TRIPS,
    SOURCE_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_COLUMNS,
    UPSERTS,
    VALUE_COLUMNS,
    ZIPS_AS_STRINGS,
    batchwise_versions,
    differs_from_previous,
    format_columns,
    millis,
    newest,
    latest_as_of_each_batch,
    timeline_versions,
)

FULL_CHANGE_HISTORY = (
    f"SELECT change_id, {HISTORY_COLUMNS} FROM ({timeline_versions()})"
)

HISTORY_WITH_DELETES = f"""
WITH effective AS (
    SELECT * FROM ({latest_as_of_each_batch(CHANGES_WITH_DELETES)})
    WINDOW merges AS (PARTITION BY trip_id ORDER BY after_batch)
    QUALIFY op = 'd' OR lag(op) OVER merges = 'd' OR {differs_from_previous("merges")})
SELECT {TRIP_COLUMNS}, changed_at AS valid_from, lead(changed_at) OVER trip AS valid_to,
       lead(op) OVER trip IS NULL AS is_current, after_batch AS batch_id,
       lead(op) OVER trip IS NOT DISTINCT FROM 'd' AS deleted
FROM effective WINDOW trip AS (PARTITION BY trip_id ORDER BY after_batch)
QUALIFY op != 'd'"""

_SEEDED_UPSERTS = f"""
{UPSERTS}
UNION ALL BY NAME
SELECT {ZIPS_AS_STRINGS}, {millis("tpep_pickup_datetime")} AS ts_ms,
       make_timestamp(ts_ms * 1000) AS changed_at,
       (SELECT coalesce(min(batch_id), 0) - 1 FROM trip_changes) AS batch_id
FROM (
    SELECT * FROM ({KEYED_TRIPS}) WHERE tpep_pickup_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {SOURCE_COLUMNS}) = 1)"""

SEEDED_HISTORY = f"""
WITH seeded AS ({_SEEDED_UPSERTS}) SELECT {HISTORY_COLUMNS} FROM ({batchwise_versions("FROM seeded")})"""

HISTORY_WITH_LATEST_TIMES = f"""
SELECT trip_id, {format_columns(TIMESTAMP_COLUMNS, "n.{0}")}, {format_columns(TRACKED_COLUMNS, "v.{0}")},
       valid_from, valid_to, is_current, v.batch_id
FROM ({batchwise_versions()}) v JOIN ({newest(UPSERTS)}) n USING (trip_id)"""

HISTORY_FROM_EXTRACTS = f"""
SELECT trip_id, {format_columns(VALUE_COLUMNS, "after_{0} AS {0}")}, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER trip AS valid_to, lead(op) OVER trip IS NULL AS is_current
FROM ({EXTRACT_DIFFERENCES}) WINDOW trip AS (PARTITION BY trip_id ORDER BY snapshot_ts)
QUALIFY op != 'd'"""

VERSION_FEED = f"""
WITH versions AS (
    SELECT *, lag(batch_id) OVER batches AS last_batch, lead(batch_id) OVER batches AS next_batch
    FROM ({batchwise_versions()}) WINDOW batches AS (PARTITION BY trip_id ORDER BY batch_id))
SELECT batch_id, if(last_batch IS NULL, 'insert', 'succeed') AS action, {TRIP_COLUMNS}, valid_from,
       NULL::TIMESTAMP AS valid_to
FROM versions
UNION ALL
SELECT next_batch, 'close', {TRIP_COLUMNS}, valid_from, valid_to FROM versions WHERE NOT is_current"""

BITEMPORAL_HISTORY = f"""
WITH batches AS (
    SELECT batch_id AS known, row_number() OVER (ORDER BY batch_id) AS turn,
           lead(batch_id) OVER (ORDER BY batch_id) AS next_known
    FROM (SELECT DISTINCT batch_id FROM trip_changes)),
known AS (SELECT * FROM ({UPSERTS}) JOIN batches ON batch_id <= known),
believed AS (
    SELECT *, turn - row_number() OVER (PARTITION BY change_id, valid_to ORDER BY turn) AS run
    FROM ({timeline_versions("FROM known", key="trip_id, turn")}))
SELECT change_id, {TRIP_COLUMNS}, valid_from, valid_to, min(known) AS known_from_batch,
       last(next_known ORDER BY turn) AS known_to_batch
FROM believed GROUP BY change_id, {TRIP_COLUMNS}, valid_from, valid_to, run"""

USER_STATES = f"""
WITH weekly AS (
    SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date_trunc('week', ts)
        ORDER BY {format_columns("ts, event_id, event_type, value, props", "{0} DESC NULLS LAST")}) = 1),
opening AS (
    SELECT * FROM weekly WINDOW weeks AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY {differs_from_previous("weeks", "event_type")})
SELECT user_id, event_type, value, props, ts AS valid_from, lead(ts) OVER person AS valid_to,
       lead(ts) OVER person IS NULL AS is_current
FROM opening WINDOW person AS (PARTITION BY user_id ORDER BY ts)"""

SUPPLY_TERMS = f"""
WITH daily AS (
    SELECT * FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l_partkey, l_suppkey, l_shipdate
        ORDER BY {format_columns("l_orderkey, l_linenumber, l_discount, l_tax", "{0} DESC NULLS LAST")}) = 1),
opening AS (
    SELECT * FROM daily WINDOW days AS (PARTITION BY l_partkey, l_suppkey ORDER BY l_shipdate)
    QUALIFY {differs_from_previous("days", "l_discount, l_tax")})
SELECT l_partkey, l_suppkey, l_discount, l_tax, l_shipdate AS valid_from,
       lead(l_shipdate) OVER pair AS valid_to, lead(l_shipdate) OVER pair IS NULL AS is_current
FROM opening WINDOW pair AS (PARTITION BY l_partkey, l_suppkey ORDER BY l_shipdate)"""

"""DuckDB reference queries for the gold jobs."""

from annals.plans.bronze_sql import PARSED_MESSAGES
from annals.trips_sql import (
    HISTORY_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_COLUMNS,
    UPSERTS,
    VERSION_ORDER,
    null_safe_equals,
    differs_from_previous,
    format_columns,
    newest,
)

FIRST_VERSIONS = f"""
SELECT {TRIP_COLUMNS}, changed_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM ({newest(UPSERTS)})"""


def _merge_actions_sql(
    history_table: str, changes_sql: str, tracked_columns: str = TRACKED_COLUMNS
) -> str:
    return f"""
    SELECT DISTINCT trip_id,
        CASE WHEN current_rows > 1 THEN 'conflict'
             WHEN e.trip_id IS NULL THEN 'untouched'
             WHEN h.trip_id IS NULL THEN 'insert'
             WHEN changed_at < valid_from THEN 'stale'
             WHEN NOT {null_safe_equals("e", "h", tracked_columns)} THEN 'replace'
             ELSE 'unchanged' END AS action,
        change_id
    FROM ({newest(changes_sql)}) e
    FULL JOIN (
        SELECT *, count(*) OVER (PARTITION BY trip_id) AS current_rows
        FROM {history_table} WHERE is_current AND trip_id IS NOT NULL) h USING (trip_id)"""


def _merged_history_sql(
    history_table: str,
    changes_sql: str,
    tracked_columns: str = TRACKED_COLUMNS,
    columns: str = TRIP_COLUMNS,
) -> str:
    return f"""
    WITH actions AS ({_merge_actions_sql(history_table, changes_sql, tracked_columns)}),
    opening AS (
        SELECT e.* FROM ({newest(changes_sql)}) e JOIN actions USING (trip_id)
        WHERE action IN ('insert', 'replace'))
    SELECT {format_columns(columns, "h.{0}")}, valid_from, coalesce(changed_at, valid_to) AS valid_to,
           if(changed_at IS NULL, is_current, false) AS is_current
    FROM {history_table} h LEFT JOIN opening o ON o.trip_id = if(is_current, h.trip_id, NULL)
    UNION ALL
    SELECT {columns}, changed_at, NULL, true FROM opening"""


MERGE_ACTIONS = _merge_actions_sql("trip_history", UPSERTS)

MERGED_HISTORY = _merged_history_sql("trip_history", UPSERTS)

HISTORY_WITH_TIPS = f"""
WITH parsed AS (
    SELECT message_id AS change_id, op, ts_ms, make_timestamp(ts_ms * 1000) AS changed_at,
           {format_columns(TRIP_COLUMNS, "after_{0} AS {0}")}, if(status = 'ok', payload, NULL) AS object
    FROM ({PARSED_MESSAGES}) JOIN change_messages USING (message_id)),
sound AS MATERIALIZED (
    SELECT *, TRY_CAST(json_extract_string(object, '$.after.tip_amount') AS DOUBLE) AS tip_amount
    FROM parsed
    WHERE object IS NOT NULL AND NOT list_has_any(
        json_type(object, ['$.before.tip_amount', '$.after.tip_amount']),
        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])),
changes AS (FROM sound WHERE op IN ('c', 'u') AND trip_id IS NOT NULL AND ts_ms IS NOT NULL),
before_tips AS (
    FROM changes c
    WHERE NOT EXISTS (FROM sound s WHERE s.tip_amount IS NOT NULL AND s.change_id <= c.change_id)),
narrow AS (
    SELECT *, NULL::DOUBLE AS tip_amount FROM ({_merged_history_sql("trip_history", "FROM before_tips")}))
FROM ({_merged_history_sql("narrow", "FROM changes", f"{TRACKED_COLUMNS}, tip_amount", f"{TRIP_COLUMNS}, tip_amount")})"""

RETAINED_HISTORY = f"""
SELECT {HISTORY_COLUMNS} FROM trip_history
WHERE (NOT is_current AND valid_to <= TIMESTAMP '2025-02-01') IS NOT TRUE"""

REPAIRED_HISTORY = f"""
WITH last_of_start AS (
    SELECT * FROM trip_history WHERE trip_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, valid_from
        ORDER BY {format_columns(VERSION_ORDER, "{0} DESC NULLS FIRST")}) = 1),
kept AS (
    SELECT * FROM last_of_start WINDOW starts AS (PARTITION BY trip_id ORDER BY valid_from)
    QUALIFY {differs_from_previous("starts")})
SELECT {TRIP_COLUMNS}, valid_from, lead(valid_from) OVER trip AS valid_to,
       lead(valid_from) OVER trip IS NULL AS is_current
FROM kept WINDOW trip AS (PARTITION BY trip_id ORDER BY valid_from)"""

BACKFILLED_HISTORY = f"""
WITH late AS (
    SELECT * FROM ({UPSERTS}) e
    WHERE EXISTS (FROM trip_history h WHERE h.trip_id = e.trip_id AND valid_from > changed_at)
      AND NOT EXISTS (FROM trip_history h WHERE h.trip_id = e.trip_id AND valid_from = changed_at)
    QUALIFY row_number() OVER (PARTITION BY trip_id, ts_ms ORDER BY change_id DESC) = 1),
starts AS (SELECT trip_id, valid_from FROM trip_history UNION SELECT trip_id, changed_at FROM late),
stored AS (
    SELECT *, (
        SELECT min(changed_at) FROM late l
        WHERE l.trip_id = h.trip_id AND changed_at > valid_from
          AND (valid_to IS NULL OR changed_at < valid_to)) AS cut
    FROM trip_history h)
SELECT {TRIP_COLUMNS}, valid_from, coalesce(cut, valid_to) AS valid_to,
       if(cut IS NULL, is_current, false) AS is_current, false AS backfilled
FROM stored
UNION ALL
SELECT {TRIP_COLUMNS}, changed_at,
       (SELECT min(valid_from) FROM starts s
        WHERE s.trip_id = l.trip_id AND valid_from > changed_at),
       false, true
FROM late l"""

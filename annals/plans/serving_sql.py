"""DuckDB reference queries for the serving jobs at their default timestamps."""

from annals.trips_sql import (
    HISTORY_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_COLUMNS,
    VALUE_COLUMNS,
    VERSION_ORDER,
    null_safe_equals,
    format_columns,
    flat,
)

_VERSION_ORDER_DESC = format_columns(VERSION_ORDER, "{0} DESC NULLS FIRST")


def _versions_as_of_sql(time: str) -> str:
    return f"""
    SELECT {TRIP_COLUMNS}, valid_from, valid_to FROM trip_history
    WHERE trip_id IS NOT NULL AND valid_from <= TIMESTAMP '{time}'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_VERSION_ORDER_DESC}) = 1
        AND (valid_to IS NULL OR valid_to > TIMESTAMP '{time}')"""


CURRENT_VERSIONS = (
    f"SELECT {TRIP_COLUMNS}, valid_from FROM trip_history WHERE is_current"
)

PAST_VERSIONS = _versions_as_of_sql("2025-02-15")

NET_DIFFERENCES = f"""
SELECT trip_id,
    CASE WHEN old.trip_id IS NULL THEN 'added' WHEN new.trip_id IS NULL THEN 'removed'
         WHEN NOT {null_safe_equals("old", "new")} THEN 'changed' END AS difference,
    {flat("old", TRACKED_COLUMNS)}, {flat("new", TRACKED_COLUMNS)}
FROM ({_versions_as_of_sql("2025-02-01")}) AS old
FULL JOIN ({_versions_as_of_sql("2025-03-01")}) AS new USING (trip_id)
WHERE difference IS NOT NULL"""

LOOKUP_RESULTS = f"""
WITH answers AS (
    SELECT lookup_id, {VALUE_COLUMNS}, valid_from, valid_to
    FROM trip_lookups JOIN trip_history USING (trip_id) WHERE valid_from <= as_of
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY {_VERSION_ORDER_DESC}) = 1
        AND (valid_to IS NULL OR valid_to > as_of))
SELECT lookup_id, trip_id, as_of, valid_from IS NOT NULL AS found, {VALUE_COLUMNS}, valid_from, valid_to
FROM trip_lookups LEFT JOIN answers USING (lookup_id)"""

KEYED_VERSIONS = f"""
SELECT sha256(trip_id || '|' || valid_from) AS version_key,
       dense_rank() OVER (PARTITION BY trip_id ORDER BY valid_from) AS version_no, {HISTORY_COLUMNS}
FROM trip_history WHERE trip_id IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, valid_from ORDER BY {_VERSION_ORDER_DESC}) = 1"""

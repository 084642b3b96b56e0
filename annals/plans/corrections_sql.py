"""DuckDB reference SQL for the trip history after correction rules are applied."""

from annals.plans.gold_sql import REPAIRED_HISTORY
from annals.trips_sql import (
    KEYED_TRIPS,
    SOURCE_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
    ZIPS_AS_STRINGS,
    format_columns,
    millis,
)

_NUMBERS = "fare_amount, trip_distance"
_ADDED = "sum(if(field_name = '{0}', amount, 0)::DECIMAL(24, 12))::DOUBLE AS added_{0}"
_CORRECTED = "if(added_{0} = 0, {0}, round({0} + added_{0}, 6))"
_CHANGES = format_columns(_NUMBERS, f"{_CORRECTED} IS DISTINCT FROM {{0}}", " OR ")

CORRECTED_HISTORY = f"""
WITH RECURSIVE repaired AS ({REPAIRED_HISTORY}),
trips AS (
    SELECT {TRIP_COLUMNS}, {millis("valid_from")} AS seen_ms FROM repaired WHERE is_current
    UNION ALL BY NAME
    SELECT {ZIPS_AS_STRINGS} FROM (
        SELECT * FROM ({KEYED_TRIPS}) ANTI JOIN repaired USING (trip_id)
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {SOURCE_COLUMNS}) = 1)),
rules AS (
    SELECT DISTINCT * EXCLUDE (rule_id), max(ts_ms) OVER (PARTITION BY batch_id) AS effective_ms
    FROM correction_rules
    WHERE field_name IN ('fare_amount', 'trip_distance') AND amount != 0 AND abs(amount) < 1000000
      AND (pickup_from >= pickup_to) IS NOT TRUE),
totals AS (
    SELECT trip_id, effective_ms, {format_columns(_NUMBERS, _ADDED)},
           row_number() OVER (PARTITION BY trip_id ORDER BY batch_id) - 1 AS turn
    FROM trips t JOIN rules r ON (r.pickup_zip IS NULL OR r.pickup_zip = t.pickup_zip)
        AND (pickup_from IS NULL OR tpep_pickup_datetime >= pickup_from)
        AND (pickup_to IS NULL OR tpep_pickup_datetime < pickup_to)
    GROUP BY trip_id, batch_id, effective_ms),
states AS (
    SELECT {TRIP_COLUMNS}, seen_ms, 0 AS turn, false AS opens FROM trips
    UNION ALL
    SELECT trip_id, {TIMESTAMP_COLUMNS}, {format_columns(_NUMBERS, _CORRECTED)}, pickup_zip, dropoff_zip,
           if({_CHANGES},
              greatest(effective_ms, seen_ms + 1, {millis(f"greatest({TIMESTAMP_COLUMNS})")} + 1), seen_ms),
           turn + 1, {_CHANGES}
    FROM states JOIN totals USING (trip_id, turn)),
versions AS (
    SELECT {TRIP_COLUMNS}, valid_from FROM repaired
    UNION ALL SELECT {TRIP_COLUMNS}, make_timestamp(seen_ms * 1000) FROM states WHERE opens)
SELECT *, lead(valid_from) OVER trip AS valid_to, lead(valid_from) OVER trip IS NULL AS is_current
FROM versions WINDOW trip AS (PARTITION BY trip_id ORDER BY valid_from)"""

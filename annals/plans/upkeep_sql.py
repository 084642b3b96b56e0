"""DuckDB reference query for a run with backfill, archiving and an added column."""

from annals.trips_sql import TRIP_COLUMNS, UPSERTS, batchwise_versions

_BEFORE_LAST_BATCH = "batch_id < (SELECT max(batch_id) FROM trip_changes)"

MAINTAINED_HISTORY = f"""
WITH merged AS ({batchwise_versions()}),
earlier AS (SELECT trip_id, changed_at FROM merged WHERE {_BEFORE_LAST_BATCH}),
late AS (
    SELECT * FROM ({UPSERTS} AND {_BEFORE_LAST_BATCH}) e ANTI JOIN earlier USING (trip_id, changed_at)
    WHERE changed_at < (SELECT max(changed_at) FROM earlier WHERE trip_id = e.trip_id)
    QUALIFY row_number() OVER (PARTITION BY trip_id, ts_ms ORDER BY change_id DESC) = 1),
versions AS (
    SELECT change_id, batch_id, {TRIP_COLUMNS}, changed_at, false AS backfilled FROM merged
    UNION ALL SELECT change_id, batch_id, {TRIP_COLUMNS}, changed_at, true FROM late)
SELECT change_id, {TRIP_COLUMNS}, NULL::DOUBLE AS tip_amount, changed_at AS valid_from,
       lead(changed_at) OVER trip AS valid_to, valid_to IS NULL AS is_current, backfilled,
       coalesce(valid_to <= '2025-03-17' AND lead({_BEFORE_LAST_BATCH}) OVER trip, false) AS archived
FROM versions WINDOW trip AS (PARTITION BY trip_id ORDER BY changed_at, change_id)"""

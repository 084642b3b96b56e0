"""DuckDB reference queries for the batch runs."""

from annals.trips_sql import (
    HISTORY_COLUMNS,
    IS_NOOP_UPDATE,
    UPSERTS,
    batchwise_versions,
)

BATCHWISE_HISTORY = f"SELECT {HISTORY_COLUMNS} FROM ({batchwise_versions()})"

HISTORY_BY_BATCH = f"SELECT {HISTORY_COLUMNS}, batch_id FROM ({batchwise_versions()})"

_EARLIER_UPSERTS = f"{UPSERTS} AND batch_id < (SELECT max(batch_id) FROM trip_changes)"
HISTORY_BEFORE_LAST_BATCH = (
    f"SELECT {HISTORY_COLUMNS} FROM ({batchwise_versions(_EARLIER_UPSERTS)})"
)

BATCH_LEDGER = f"""
WITH versions AS (
    SELECT batch_id, row_number() OVER (PARTITION BY trip_id ORDER BY batch_id) = 1 AS is_first
    FROM ({batchwise_versions()}))
SELECT batch_id,
    (SELECT count(*) FROM trip_changes WHERE batch_id <= b.batch_id) AS bronze_rows,
    (SELECT count(*) FROM trip_changes WHERE batch_id <= b.batch_id AND op IN ('c', 'u'))
        AS silver_rows,
    (SELECT count(*) FROM versions WHERE batch_id <= b.batch_id) AS history_rows,
    (SELECT count(*) FROM versions WHERE batch_id <= b.batch_id AND is_first) AS current_rows,
    (SELECT count(*) FROM versions WHERE batch_id = b.batch_id AND is_first) AS inserted,
    (SELECT count(*) FROM versions WHERE batch_id = b.batch_id AND NOT is_first) AS replaced,
    EXISTS (FROM versions WHERE batch_id = b.batch_id) AS grew
FROM (SELECT DISTINCT batch_id FROM trip_changes) b"""

GATE_RESULTS = f"""
WITH batches AS (
    SELECT batch_id, history_rows, count(*) FILTER ({IS_NOOP_UPDATE}) AS no_change_rows
    FROM trip_changes JOIN ({BATCH_LEDGER}) USING (batch_id) GROUP BY ALL),
judged AS (
    SELECT *, min(batch_id) FILTER (no_change_rows > 0 OR history_rows < 2) OVER () AS failing
    FROM batches)
SELECT batch_id,
    CASE WHEN batch_id > failing THEN 'skipped' WHEN batch_id = failing THEN 'failed'
         ELSE 'passed' END AS status,
    if(batch_id > failing, NULL, no_change_rows) AS no_change_rows,
    if(batch_id > failing, NULL, history_rows) AS history_rows
FROM judged"""

"""DuckDB SQL for the expected final ledger of the quality-gated stream."""

from annals.trips_sql import IS_NOOP_UPDATE, UPSERTS, batchwise_versions, format_columns

_OUTCOMES = "no_change, filtered, unusable, accepted"
_OUTCOME_COUNTS = format_columns(
    _OUTCOMES, "count(*) FILTER (fate = '{0}') AS {0}_rows"
)

SCREENING_LEDGER = f"""
WITH versions AS ({batchwise_versions(f"{UPSERTS} AND NOT {IS_NOOP_UPDATE}")}),
fates AS (
    SELECT batch_id,
        CASE WHEN {IS_NOOP_UPDATE} THEN 'no_change' WHEN (op IN ('c', 'u')) IS NOT TRUE THEN 'filtered'
             WHEN after.trip_id IS NULL OR ts_ms IS NULL THEN 'unusable' ELSE 'accepted' END AS fate
    FROM trip_changes),
batches AS (SELECT batch_id, count(*) AS received_rows, {_OUTCOME_COUNTS} FROM fates GROUP BY batch_id)
SELECT b.*, count(*) AS history_rows, count(DISTINCT trip_id) AS current_rows
FROM batches b JOIN versions ON after_batch <= b.batch_id GROUP BY ALL HAVING count(*) >= 2"""

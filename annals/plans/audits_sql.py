"""DuckDB reference queries for the audit jobs."""

from annals.plans.silver_sql import FLAT_AFTER_IMAGES
from annals.trips_sql import HISTORY_COLUMNS, IS_NOOP_UPDATE, TRIP_COLUMNS

CHECK_RESULTS = f"""
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (VALUES
    ('single_current', (SELECT count(*) FROM (
        SELECT trip_id FROM trip_history WHERE is_current GROUP BY trip_id HAVING count(*) > 1))),
    ('bronze_schema', 0),
    ('real_changes', (SELECT count(*) FROM trip_changes WHERE {IS_NOOP_UPDATE})),
    ('silver_schema', 0),
    ('closed_have_end',
        (SELECT count(*) FROM trip_history WHERE NOT is_current AND valid_to IS NULL)),
    ('history_present', (
        SELECT (count(*) > count(*) FILTER (is_current)
                AND count(*) FILTER (NOT is_current) = 0)::INT
        FROM trip_history)),
    ('minimum_rows', (SELECT (count(*) < 2)::INT FROM trip_history))
) checks(check_name, violations)"""

OFFENDING_ROWS = f"""
SELECT layer, {HISTORY_COLUMNS}, event_ts
FROM (
    SELECT 'gold' AS layer, * FROM trip_history
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM ({FLAT_AFTER_IMAGES}))
WHERE trip_id IN (
    SELECT trip_id FROM trip_history WHERE is_current GROUP BY trip_id HAVING count(*) > 1)"""

CURRENT_VIOLATIONS = """
SELECT trip_id, if(current_rows = 0, 'no_current', 'several_current') AS problem,
       current_rows, total_rows
FROM (
    SELECT trip_id, count(*) FILTER (is_current) AS current_rows, count(*) AS total_rows
    FROM trip_history WHERE trip_id IS NOT NULL GROUP BY trip_id)
WHERE current_rows != 1"""

ROW_DEFECTS = """
FROM (
    SELECT unnest([
            if(NOT is_current AND valid_to IS NULL, 'closed_without_end', NULL),
            if(is_current AND valid_to IS NOT NULL, 'current_with_end', NULL),
            if(valid_to < valid_from, 'ends_before_start', NULL),
            if(trip_id IS NULL, 'null_key', NULL),
            if(valid_from IS NULL, 'null_start', NULL),
            if(is_current IS NULL, 'null_flag', NULL)]) AS defect,
        trip_id, valid_from, valid_to, is_current
    FROM trip_history)
WHERE defect IS NOT NULL"""

GAPS_AND_OVERLAPS = """
SELECT trip_id, if(valid_to < next_valid_from, 'gap', 'overlap') AS problem,
       valid_from, valid_to, next_valid_from
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY trip_id ORDER BY valid_from, valid_to)
        AS next_valid_from
    FROM trip_history WHERE trip_id IS NOT NULL AND valid_from IS NOT NULL)
WHERE next_valid_from IS NOT NULL AND valid_to IS DISTINCT FROM next_valid_from"""

LOWEST_KEYS = f"""
SELECT (row_number() OVER (ORDER BY {TRIP_COLUMNS}))::INT AS position, {TRIP_COLUMNS}
FROM trip_history WHERE is_current AND trip_id IS NOT NULL
QUALIFY position <= 2"""

AUDIT_SAMPLE = f"SELECT {HISTORY_COLUMNS} FROM trip_history WHERE starts_with(sha256(trip_id), '0')"

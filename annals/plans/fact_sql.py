"""DuckDB reference SQL for the fact jobs."""

from annals.trips_sql import (
    CHANGES_WITH_DELETES,
    KEYED_TRIPS,
    SOURCE_COLUMNS,
    SOURCE_AS_STRINGS,
    TRIP_COLUMNS,
    ZIPS_AS_STRINGS,
    null_safe_equals,
    newest,
)

FACT_TRIPS = KEYED_TRIPS

DUPLICATE_KEYS = f"""
SELECT trip_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       if(count(*) = 1, 'repeated', 'collision') AS cause
FROM (SELECT *, count(*) AS copies FROM ({KEYED_TRIPS}) GROUP BY ALL)
GROUP BY trip_id HAVING sum(copies) > 1"""

NULL_SAFE_KEYS = f"""
SELECT DISTINCT
    sha256(array_to_string(list_transform({SOURCE_AS_STRINGS}, lambda t: coalesce(t, '')), '|'))
        AS safe_trip_id,
    *
FROM ({KEYED_TRIPS})"""

UPSERTED_FACT = f"""
WITH decided AS ({newest(CHANGES_WITH_DELETES)}),
first_rows AS (
    SELECT * FROM ({KEYED_TRIPS})
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {SOURCE_COLUMNS}) = 1)
SELECT {TRIP_COLUMNS}, changed_at AS updated_at FROM decided WHERE op != 'd'
UNION ALL
SELECT {TRIP_COLUMNS}, NULL
FROM (SELECT {ZIPS_AS_STRINGS} FROM first_rows) ANTI JOIN decided USING (trip_id)"""

RECONCILIATION = f"""
WITH fact AS (SELECT {ZIPS_AS_STRINGS} FROM ({KEYED_TRIPS})),
counted AS (
    SELECT trip_id,
        (SELECT count(*) FROM fact f WHERE f.trip_id = k.trip_id) AS fact_rows,
        (SELECT count(*) FROM trip_history h WHERE h.trip_id = k.trip_id) AS history_rows,
        (SELECT count(*) FROM trip_history h WHERE h.trip_id = k.trip_id AND is_current)
            AS current_rows
    FROM (SELECT trip_id FROM fact UNION SELECT trip_id FROM trip_history) k
    WHERE trip_id IS NOT NULL),
equal AS (
    SELECT trip_id FROM fact f JOIN trip_history h USING (trip_id)
    WHERE is_current AND {null_safe_equals("f", "h")})
SELECT trip_id,
    CASE WHEN history_rows = 0 THEN 'not_in_history'
         WHEN fact_rows = 0 THEN 'not_in_fact'
         WHEN current_rows != 1 THEN 'unclear'
         WHEN trip_id IN (FROM equal) THEN 'same'
         ELSE 'corrected' END AS status,
    fact_rows, current_rows
FROM counted"""

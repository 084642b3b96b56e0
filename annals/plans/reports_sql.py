"""DuckDB reference queries for the history reports."""

from annals.trips_sql import TRACKED_COLUMNS, VERSION_ORDER, null_safe_equals

_HAS_NONEMPTY_VALIDITY = (
    "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
)


def _total_fare_sql(fare_expr: str) -> str:
    return f"round(coalesce(sum(if(isfinite({fare_expr}), {fare_expr}, 0)::DECIMAL(30, 12)), 0), 2)::DOUBLE"


FARE_PERIODS = f"""
WITH marked AS (
    SELECT *, valid_from IS DISTINCT FROM lag(valid_to) OVER trip
              OR fare_amount IS DISTINCT FROM lag(fare_amount) OVER trip AS starts
    FROM (
        SELECT DISTINCT trip_id, fare_amount, valid_from, valid_to FROM trip_history
        WHERE trip_id IS NOT NULL AND {_HAS_NONEMPTY_VALIDITY})
    WINDOW trip AS (PARTITION BY trip_id ORDER BY valid_from, valid_to, fare_amount)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY trip_id ORDER BY valid_from, valid_to, fare_amount) AS period_no
    FROM marked)
SELECT trip_id, period_no, fare_amount, min(valid_from) AS valid_from,
       last(valid_to ORDER BY valid_from) AS valid_to, count(*) AS versions
FROM numbered GROUP BY trip_id, period_no, fare_amount"""

DAILY_FARES = f"""
WITH versions AS (
    SELECT valid_from::DATE AS opens, valid_to::DATE AS closes, fare_amount
    FROM trip_history WHERE {_HAS_NONEMPTY_VALIDITY}),
dates(report_date) AS (SELECT opens FROM versions UNION SELECT closes FROM versions),
started AS (
    SELECT *, closes IS NULL OR closes > report_date AS live
    FROM dates JOIN versions ON opens <= report_date)
SELECT report_date, count(*) FILTER (opens = report_date) AS opened,
       count(*) FILTER (closes = report_date) AS closed, count(*) FILTER (live) AS live_versions,
       {_total_fare_sql("if(live, fare_amount, 0)")} AS total_fare
FROM started GROUP BY report_date"""

RESTATED_FARES = f"""
WITH single AS (
    SELECT * FROM trip_history WHERE is_current QUALIFY count(*) OVER (PARTITION BY trip_id) = 1),
earliest AS (
    SELECT * FROM trip_history
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {VERSION_ORDER}) = 1)
SELECT c.tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       count(*) FILTER (c.fare_amount IS DISTINCT FROM e.fare_amount) AS restated_trips,
       {_total_fare_sql("e.fare_amount")} AS first_total, {_total_fare_sql("c.fare_amount")} AS current_total
FROM single c JOIN earliest e USING (trip_id) GROUP BY pickup_date"""

REVISIONS = f"""
WITH states AS (
    SELECT DISTINCT *, struct_pack({TRACKED_COLUMNS}) AS state FROM trip_history
    WHERE trip_id IS NOT NULL AND valid_from IS NOT NULL),
paired AS (
    SELECT *, row_number() OVER trip AS place, lag(state) OVER trip AS one_back,
           lag(state, 2) OVER trip AS two_back
    FROM states WINDOW trip AS (PARTITION BY trip_id ORDER BY {VERSION_ORDER}))
SELECT trip_id, count(*) AS versions, min(valid_from) AS first_from, max(valid_from) AS last_from,
    count(*) FILTER (place > 1 AND NOT {null_safe_equals("state", "one_back", "fare_amount")}) AS fare_changes,
    count(*) FILTER (place > 1 AND NOT {null_safe_equals("state", "one_back", "trip_distance")})
        AS distance_changes,
    count(*) FILTER (place > 1 AND NOT {null_safe_equals("state", "one_back", "pickup_zip, dropoff_zip")})
        AS zip_changes,
    count(*) FILTER (place > 2 AND NOT {null_safe_equals("state", "one_back")}
        AND {null_safe_equals("state", "two_back")}) AS reversals
FROM paired GROUP BY trip_id"""

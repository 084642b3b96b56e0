"""DuckDB reference SQL for the deterministic parts of the fare models."""

from annals.trips_sql import UPSERTS

# Fit two regressors using simple regressions, by partialling out miles (Frisch-Waugh-Lovell).
TARIFF = """
WITH rides AS (
    SELECT fare_amount AS fare, trip_distance AS miles,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
    FROM trip_history
    WHERE is_current AND fare > 0 AND fare <= 500 AND miles > 0 AND miles <= 100
      AND minutes > 0 AND minutes <= 360),
apart AS (SELECT *, minutes - miles * regr_slope(minutes, miles) OVER () AS own_minutes FROM rides),
timed AS (SELECT *, regr_slope(fare, own_minutes) OVER () AS per_minute FROM apart),
fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER () AS per_mile,
           regr_intercept(fare - per_minute * minutes, miles) OVER () AS intercept
    FROM timed)
SELECT count(*) AS training_rows, min(intercept) AS intercept, min(per_mile) AS per_mile,
       min(per_minute) AS per_minute,
       sqrt(avg((fare - intercept - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM fitted"""

LABELED_CREATED_TRIPS = f"""
WITH changes AS ({UPSERTS}),
creations AS (
    SELECT * FROM changes WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms, change_id) = 1)
SELECT trip_id,
    EXISTS (
        FROM changes u
        WHERE u.trip_id = c.trip_id AND u.op = 'u'
          AND (u.ts_ms, u.change_id) > (c.ts_ms, c.change_id)
          AND u.fare_amount IS DISTINCT FROM c.fare_amount) AS corrected,
    right(trip_id, 1) IN ('0', '1', '2', '3') AS held_out
FROM creations c"""

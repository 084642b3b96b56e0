"""DuckDB reference query that fully recomputes the revenue totals after each batch."""

from annals.trips_sql import batchwise_versions

REVENUE_BY_BATCH = f"""
WITH versions AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pickup_zip, after_batch AS opened,
           lead(after_batch) OVER (PARTITION BY trip_id ORDER BY after_batch) AS closed,
           if(abs(fare_amount) < 1000000, fare_amount, 0)::VARCHAR::DECIMAL(38, 18) AS fare
    FROM ({batchwise_versions()})),
touched AS (
    SELECT DISTINCT unnest([opened, closed]) AS batch_id, pickup_date, pickup_zip FROM versions)
SELECT t.*, count(opened) AS trips, round(coalesce(sum(fare), 0), 6)::DOUBLE AS total_fare
FROM touched t LEFT JOIN versions v
    ON t.pickup_date IS NOT DISTINCT FROM v.pickup_date
    AND t.pickup_zip IS NOT DISTINCT FROM v.pickup_zip
    AND opened <= batch_id AND (closed <= batch_id) IS NOT TRUE
WHERE batch_id IS NOT NULL GROUP BY ALL"""

-- A fresh summary by day and zone, once delivered months have replaced stored ones.
WITH delivered AS (
  SELECT *, file_name[10:13]::INT AS year, file_name[15:16]::INT AS month
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), kept AS (
  FROM bronze_trips ANTI JOIN delivered USING (year, month)
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trips,
  sum(trip_distance) AS miles, sum(total_amount) AS revenue
FROM (FROM kept UNION ALL BY NAME FROM delivered)
WHERE isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
  AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL

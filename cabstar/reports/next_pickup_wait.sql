-- The wait from each dropoff to the next pickup in its zone, by an as-of join.
WITH trips AS (
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
), waits AS (
  SELECT d.dolocationid, hour(d.tpep_dropoff_datetime)::INT AS hour_of_day,
    epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime) AS micros
  FROM (FROM trips WHERE dolocationid IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL) d
  ASOF LEFT JOIN trips p
    ON p.pulocationid = d.dolocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
)
SELECT dolocationid, hour_of_day, count(*) AS dropoffs,
  count(*) FILTER (micros <= 3600000000) AS followed,
  avg(micros) FILTER (micros <= 3600000000) / 1e6 AS mean_wait_seconds
FROM waits
GROUP BY ALL

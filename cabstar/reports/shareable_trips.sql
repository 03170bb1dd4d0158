-- Trips that could share a cab, from listing every pair of them.
WITH trips AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id
  FROM (
    SELECT DISTINCT vendorid, epoch_us(tpep_pickup_datetime) AS micros, tpep_dropoff_datetime,
      pulocationid, dolocationid
    FROM bronze_trips
    WHERE isfinite(trip_distance) AND trip_distance > 0
      AND isfinite(total_amount) AND total_amount > 0
      AND micros IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  )
)
SELECT a.pulocationid, count(DISTINCT a.id) AS trips,
  count(DISTINCT a.id) FILTER (a.id <> b.id) AS shareable_trips,
  count(*) FILTER (a.id < b.id) AS pairs
FROM trips a JOIN trips b
  ON a.pulocationid = b.pulocationid AND a.dolocationid = b.dolocationid
  AND abs(a.micros - b.micros) <= 300000000
GROUP BY ALL

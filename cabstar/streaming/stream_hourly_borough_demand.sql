-- Pickups and revenue by borough and clock hour.
SELECT borough, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips,
  sum(total_amount) AS revenue
FROM bronze_trips LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
  AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL

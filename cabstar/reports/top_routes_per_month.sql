-- The ten busiest routes of each month.
WITH routes AS (
  SELECT year, month, pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  GROUP BY ALL
)
SELECT year, month,
  row_number() OVER (
    PARTITION BY year, month ORDER BY trips DESC, pulocationid, dolocationid)::INT AS place,
  pulocationid, dolocationid, p.zone AS pickup_zone, d.zone AS dropoff_zone, trips, revenue
FROM routes
LEFT JOIN zone_lookup p ON p.locationid = pulocationid
LEFT JOIN zone_lookup d ON d.locationid = dolocationid
QUALIFY place <= 10

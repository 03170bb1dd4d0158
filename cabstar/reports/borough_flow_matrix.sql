-- Trips, passengers and revenue between boroughs.
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
  coalesce(sum(passenger_count) FILTER (isfinite(passenger_count) AND passenger_count > 0), 0)
    AS passengers,
  sum(total_amount) AS revenue,
  count(*) / sum(count(*)) OVER (PARTITION BY p.borough) AS origin_share
FROM bronze_trips
LEFT JOIN zone_lookup p ON p.locationid = pulocationid
LEFT JOIN zone_lookup d ON d.locationid = dolocationid
WHERE isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
GROUP BY p.borough, d.borough

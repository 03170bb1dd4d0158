-- Trips, revenue and routes for all subsets of year, borough and payment type.
SELECT grouping(year, borough, payment_type)::INT AS rolled_up, year, borough, payment_type,
  count(*) AS trips, sum(total_amount) AS revenue,
  count(DISTINCT pulocationid || '>' || dolocationid) AS routes
FROM bronze_trips LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
GROUP BY CUBE (year, borough, payment_type)
HAVING count(*) > 0

-- Monthly trips, revenue and fees from and to each airfield.
SELECT locationid AS location_id, direction, year, month, count(*) AS trips,
  sum(total_amount) AS revenue,
  count(*) FILTER (isfinite(airport_fee) AND airport_fee > 0) AS fee_trips,
  coalesce(sum(airport_fee) FILTER (isfinite(airport_fee) AND airport_fee > 0), 0) AS fees
FROM (
  SELECT *, 'from' AS direction, pulocationid AS place FROM bronze_trips
  UNION ALL
  SELECT *, 'to', dolocationid FROM bronze_trips
) JOIN zone_lookup ON locationid = place AND service_zone = 'Airfield'
WHERE isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
GROUP BY ALL

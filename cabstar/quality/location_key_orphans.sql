-- The ends of stored trips whose location is not listed.
FROM (
  SELECT year, month, trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM gold_trips
  UNION ALL
  SELECT year, month, trip_id, 'dropoff', dropoff_location_id FROM gold_trips
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM zone_lookup)

-- Stored trips with the texts of both their locations.
SELECT year, month, trip_id, pickup_time, total_amount,
  pickup_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
  p.service_zone AS pickup_service_zone,
  dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  d.service_zone AS dropoff_service_zone
FROM gold_trips
LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id

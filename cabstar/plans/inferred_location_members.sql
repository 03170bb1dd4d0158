-- The listed zones, and a placeholder for every other id that a fact row refers to.
WITH ends AS (
  SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id FROM gold_trips
), used AS (
  SELECT location_id, count(*) AS trip_ends FROM ends WHERE location_id IS NOT NULL GROUP BY ALL
), listed AS (
  SELECT TRY_CAST(locationid AS INT) AS location_id, * FROM zone_lookup
  WHERE location_id IS NOT NULL
)
SELECT location_id, borough, zone, service_zone, locationid IS NULL AS inferred,
  coalesce(trip_ends, 0) AS trip_ends
FROM listed FULL JOIN used USING (location_id)

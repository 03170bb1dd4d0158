-- Dropoffs against pickups for every listed zone and hour of the day.
WITH trips AS (
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
), counted AS (
  SELECT location_id, hour_of_day::INT AS hour_of_day,
    (SELECT count(*) FROM trips
     WHERE pulocationid = location_id AND hour(tpep_pickup_datetime) = g.hour_of_day) AS pickups,
    (SELECT count(*) FROM trips
     WHERE dolocationid = location_id AND hour(tpep_dropoff_datetime) = g.hour_of_day) AS dropoffs
  FROM (SELECT locationid AS location_id, unnest(range(24)) AS hour_of_day FROM zone_lookup) g
)
SELECT *, dropoffs - pickups AS net_arrivals,
  sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT
    AS running_net
FROM counted

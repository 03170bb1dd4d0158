-- Each day's peak, from counting the trips under way at every pickup.
WITH trips AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)
        BETWEEN 60000000 AND 10800000000
), levels AS (
  SELECT p.pickup, p.pickups, count(*) AS under_way
  FROM (SELECT pickup, count(*) AS pickups FROM trips GROUP BY ALL) p
  JOIN trips t ON t.pickup <= p.pickup AND p.pickup < t.dropoff
  GROUP BY ALL
)
SELECT pickup::DATE AS pickup_date, sum(pickups)::BIGINT AS trips, max(under_way) AS peak_trips,
  first(pickup ORDER BY under_way DESC, pickup) AS peak_time
FROM levels
GROUP BY ALL

-- Each zone's runs of pickups with no pause of more than 900 seconds.
WITH pickups AS (
  SELECT pulocationid, tpep_pickup_datetime AS pickup, count(*) AS trips,
    sum(total_amount) AS revenue,
    lag(tpep_pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime)
      AS previous
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
  GROUP BY pulocationid, tpep_pickup_datetime
), numbered AS (
  SELECT *, sum(if(pickup > previous + INTERVAL 900 SECOND, 1, 0))
    OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
  FROM pickups
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
  sum(trips)::BIGINT AS trips, sum(revenue) AS revenue
FROM numbered
GROUP BY pulocationid, spell

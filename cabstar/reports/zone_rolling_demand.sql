-- Each zone's daily pickups, with the days before them joined on.
WITH daily AS (
  SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    sum(total_amount) AS revenue
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
  GROUP BY ALL
)
SELECT d.pulocationid, d.pickup_date, d.trips,
  (sum(e.trips) FILTER (d.pickup_date - e.pickup_date < 7))::BIGINT AS trips_7_days,
  sum(e.revenue) AS revenue_28_days
FROM daily d JOIN daily e
  ON e.pulocationid = d.pulocationid AND d.pickup_date - e.pickup_date BETWEEN 0 AND 27
GROUP BY ALL

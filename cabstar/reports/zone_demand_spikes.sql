-- Days on which a zone had far more than its share of the city's pickups.
WITH daily AS (
  SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    sum(total_amount) AS revenue
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
  GROUP BY ALL
)
SELECT pulocationid, pickup_date, trips,
  sum(trips) OVER zone * sum(trips) OVER day / sum(trips) OVER () AS expected_trips
FROM daily
WINDOW zone AS (PARTITION BY pulocationid), day AS (PARTITION BY pickup_date)
QUALIFY (trips - 2) * sum(trips) OVER () > 3 * sum(trips) OVER zone * sum(trips) OVER day

-- Percentiles picked from each route's sorted durations.
SELECT pulocationid, dolocationid, len(sorted) AS trips,
  sorted[(50 * trips + 99) // 100] AS p50_seconds,
  sorted[(90 * trips + 99) // 100] AS p90_seconds,
  sorted[(99 * trips + 99) // 100] AS p99_seconds
FROM (
  SELECT pulocationid, dolocationid, list_sort(list(
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000)) AS sorted
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)
        BETWEEN 60000000 AND 10800000000
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  GROUP BY ALL
)

-- Statistics of the finite distances, fares and totals.
WITH measures AS (
  SELECT 'trip_distance' AS column_name, trip_distance AS x FROM bronze_trips
  UNION ALL SELECT 'fare_amount', fare_amount FROM bronze_trips
  UNION ALL SELECT 'total_amount', total_amount FROM bronze_trips
  UNION ALL SELECT unnest(['trip_distance', 'fare_amount', 'total_amount']), NULL
)
SELECT column_name, count(finite) AS value_count, count(x) - count(finite) AS non_finite_count,
  avg(finite) AS mean, stddev_samp(finite) AS stddev,
  min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM measures)
GROUP BY ALL

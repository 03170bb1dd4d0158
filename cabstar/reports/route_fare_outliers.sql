-- Metered fares beyond the outer fences of their route and year.
WITH metered AS (
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND ratecodeid = 1 AND isfinite(fare_amount)
), quartiles AS (
  SELECT year, pulocationid, dolocationid,
    list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
    list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
  FROM metered
  GROUP BY year, pulocationid, dolocationid
  HAVING count(*) >= 5
)
SELECT year, month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  pulocationid, dolocationid, fare_amount, q1, q3
FROM metered JOIN quartiles USING (year, pulocationid, dolocationid)
WHERE fare_amount > q3 + 3 * (q3 - q1) OR fare_amount < q1 - 3 * (q3 - q1)

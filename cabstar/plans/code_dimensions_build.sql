-- The payment types and rate codes that the fact's trips carry.
WITH trips AS (
  SELECT payment_type, ratecodeid, printf('%04d-%02d', year, month) AS period
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
)
SELECT dimension, code, count(*) AS trips, min(period) AS first_period, max(period) AS last_period
FROM (
  SELECT 'payment_type' AS dimension, payment_type AS code, period FROM trips
  UNION ALL
  SELECT 'rate_code', TRY_CAST(trunc(ratecodeid) AS INT), period FROM trips
)
GROUP BY ALL

-- Rows per month number, and strictly clean rows in all and per code and flag.
WITH clean AS (
  FROM bronze_trips WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count > 0
)
SELECT 'month' AS dimension, month::DOUBLE AS code, NULL::VARCHAR AS flag, count(*) AS row_count
FROM bronze_trips GROUP BY month
UNION ALL SELECT 'clean', NULL, NULL, count(*) FROM clean
UNION ALL SELECT 'ratecodeid', ratecodeid, NULL, count(*) FROM clean GROUP BY ratecodeid
UNION ALL SELECT 'payment_type', payment_type, NULL, count(*) FROM clean GROUP BY payment_type
UNION ALL SELECT 'store_and_fwd_flag', NULL, store_and_fwd_flag, count(*) FROM clean
GROUP BY store_and_fwd_flag

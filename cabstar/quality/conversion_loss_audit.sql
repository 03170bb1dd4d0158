-- What becomes of the values that are converted on the way to the warehouse.
WITH numbers AS (
  SELECT year, month, 'vendorid' AS column_name, vendorid::DOUBLE AS x FROM bronze_trips
  UNION ALL SELECT year, month, 'passenger_count', passenger_count FROM bronze_trips
  UNION ALL SELECT year, month, 'ratecodeid', ratecodeid FROM bronze_trips
), fates AS (
  SELECT year, month, column_name,
    CASE WHEN x IS NULL THEN 'null'
      WHEN NOT isfinite(x) OR trunc(x) NOT BETWEEN -2147483648 AND 2147483647 THEN 'lost'
      WHEN trunc(x) <> x THEN 'cut' ELSE 'kept' END AS fate
  FROM numbers
  UNION ALL
  SELECT year, month, 'store_and_fwd_flag',
    CASE WHEN store_and_fwd_flag IS NULL THEN 'null'
      WHEN store_and_fwd_flag IN ('Y', 'N') THEN 'kept' ELSE 'lost' END
  FROM bronze_trips
)
SELECT year, month, column_name,
  count(*) FILTER (fate = 'null') AS null_values, count(*) FILTER (fate = 'kept') AS kept_values,
  count(*) FILTER (fate = 'cut') AS cut_values, count(*) FILTER (fate = 'lost') AS lost_values
FROM fates
GROUP BY ALL

-- Each month of the fact, from the last build that had rows for it.
WITH candidates AS (
  SELECT year, month, 'gold' AS origin, 0 AS build, total_amount FROM gold_trips
  UNION ALL
  SELECT year, month, 'bronze', 1, total_amount
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
  UNION ALL
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month, 'landing', 2, total_amount
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
    AND trip_distance > 0 AND total_amount > 0
)
SELECT year, month, origin, count(*) AS row_count, count(*) AS distinct_trip_ids,
  sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
FROM (FROM candidates QUALIFY build = max(build) OVER (PARTITION BY year, month))
GROUP BY ALL

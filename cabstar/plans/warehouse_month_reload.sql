-- Each month's fact rows before and after the delivered months are swapped in.
WITH delivered AS (
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month, trip_distance, total_amount
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), moves AS (
  SELECT year, month, total_amount,
    if(year * 12 + month IN (SELECT year * 12 + month FROM delivered), 'out', 'stay') AS move
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
  UNION ALL
  SELECT year, month, total_amount, 'in' FROM delivered WHERE trip_distance > 0 AND total_amount > 0
)
SELECT year, month, count(*) FILTER (move <> 'in') AS rows_before,
  count(*) FILTER (move = 'out') AS rows_deleted, count(*) FILTER (move = 'in') AS rows_inserted,
  count(*) FILTER (move <> 'out') AS rows_after,
  sum(total_amount) FILTER (move <> 'out' AND isfinite(total_amount)) AS total_amount_sum
FROM moves
GROUP BY ALL

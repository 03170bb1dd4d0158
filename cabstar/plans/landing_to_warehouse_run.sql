-- How many rows of each landing file reach each layer.
WITH bronze AS (
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month, vendorid, total_amount,
    TRY_CAST(pulocationid AS INT) AS pickup, TRY_CAST(dolocationid AS INT) AS dropoff,
    trip_distance > 0 AND total_amount > 0 AS in_gold
  FROM (FROM landing_trips UNION ALL BY NAME FROM landing_legacy)
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), judged AS (
  SELECT *,
    (pickup IS NULL OR pickup IN (SELECT locationid FROM zone_lookup))
    AND (dropoff IS NULL OR dropoff IN (SELECT locationid FROM zone_lookup))
    AND coalesce(vendorid, 0) BETWEEN -2147483648 AND 2147483647 AS loadable
  FROM bronze
)
SELECT year, month, count(*) AS bronze_rows, count(*) FILTER (in_gold) AS gold_rows,
  count(*) FILTER (in_gold AND loadable) AS warehouse_rows,
  count(*) FILTER (in_gold AND NOT loadable) AS refused_rows,
  sum(total_amount) FILTER (in_gold AND loadable AND isfinite(total_amount)) AS warehouse_total
FROM judged
GROUP BY ALL

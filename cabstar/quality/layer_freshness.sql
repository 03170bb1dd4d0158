-- When each month was last written in bronze and in gold.
WITH files AS (
  SELECT *, split_part(object_path, '/', 1) AS layer,
    split_part(object_path, '/', 4)[6:]::INT AS year,
    split_part(object_path, '/', 5) AS month_folder, month_folder[7:]::INT AS month
  FROM bucket_objects
  WHERE regexp_full_match(object_path, '(bronze/cab/trip_data|gold/cab/fact_trip)'
    || '/year=[0-9]{4}/month=(0?[1-9]|1[0-2])/[^/._][^/]*\.parquet')
)
SELECT year, month, max(created_at) FILTER (layer = 'bronze') AS bronze_written,
  max(created_at) FILTER (layer = 'gold') AS gold_written,
  CASE WHEN gold_written IS NULL THEN 'gold_missing'
    WHEN bronze_written IS NULL THEN 'bronze_missing'
    WHEN bronze_written > gold_written THEN 'stale' ELSE 'current' END AS status
FROM files
GROUP BY year, month

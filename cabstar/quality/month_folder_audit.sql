-- Data files, bytes and folder spellings of each month in bronze and gold.
WITH files AS (
  SELECT *, split_part(object_path, '/', 1) AS layer,
    split_part(object_path, '/', 4)[6:]::INT AS year,
    split_part(object_path, '/', 5) AS month_folder, month_folder[7:]::INT AS month
  FROM bucket_objects
  WHERE regexp_full_match(object_path, '(bronze/cab/trip_data|gold/cab/fact_trip)'
    || '/year=[0-9]{4}/month=(0?[1-9]|1[0-2])/[^/._][^/]*\.parquet')
)
SELECT layer, year, month, count(*) AS data_files, sum(size_bytes)::BIGINT AS total_bytes,
  count(*) FILTER (size_bytes < 16777216) AS small_files,
  count(*) FILTER (size_bytes = 0) AS empty_files, count(DISTINCT month_folder)::INT AS spellings
FROM files
GROUP BY ALL

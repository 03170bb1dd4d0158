-- Bronze by source file, once delivered months have replaced stored ones.
WITH delivered AS (
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month,
    file_name AS source_file, total_amount
  FROM (FROM landing_trips UNION ALL BY NAME FROM landing_legacy)
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), kept AS (
  SELECT year, month, source_file, total_amount
  FROM bronze_trips ANTI JOIN delivered USING (year, month)
)
SELECT year, month, source_file, count(*) AS row_count,
  sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
FROM (FROM delivered UNION ALL FROM kept)
GROUP BY ALL

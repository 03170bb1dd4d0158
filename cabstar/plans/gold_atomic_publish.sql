-- The months of the second release, against those of the first.
WITH trips AS (
  SELECT year, month, 1 AS build, pulocationid, dolocationid, trip_distance, total_amount
  FROM bronze_trips
  UNION ALL
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month, 2,
    pulocationid, dolocationid, trip_distance, total_amount
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), builds AS (
  SELECT year, month, build, count(*) AS row_count,
    count(*) FILTER (
      pulocationid IS NOT NULL AND p.locationid IS NULL
      OR dolocationid IS NOT NULL AND d.locationid IS NULL) AS unknown_zone_rows,
    sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
  FROM trips
  LEFT JOIN zone_lookup p ON p.locationid = pulocationid
  LEFT JOIN zone_lookup d ON d.locationid = dolocationid
  WHERE trip_distance > 0 AND total_amount > 0
  GROUP BY ALL
)
SELECT 2 AS release_no, n.year, n.month,
  CASE WHEN o.build IS NULL THEN 'added' WHEN n.build = 1 THEN 'kept' ELSE 'replaced' END AS change,
  coalesce(o.row_count, 0) AS previous_rows, n.row_count, n.unknown_zone_rows, n.total_amount_sum
FROM builds n LEFT JOIN builds o ON o.year = n.year AND o.month = n.month AND o.build = 1
QUALIFY n.build = max(n.build) OVER (PARTITION BY n.year, n.month)

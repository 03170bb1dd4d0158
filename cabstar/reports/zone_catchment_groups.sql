-- Groups of zones, from following the links to main destinations both ways.
WITH RECURSIVE routes AS (
  SELECT pulocationid AS origin, dolocationid AS destination, count(*) AS n
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND pulocationid <> dolocationid
  GROUP BY ALL
), links AS (
  SELECT origin, first(destination ORDER BY bond DESC, destination) AS destination
  FROM (SELECT *, n * n / sum(n) OVER (PARTITION BY destination) AS bond FROM routes)
  GROUP BY origin
), reached(location_id, other) AS (
  SELECT DISTINCT id, id FROM (SELECT unnest([origin, destination]) AS id FROM routes)
  UNION
  SELECT location_id, destination
  FROM reached JOIN (FROM links UNION ALL SELECT destination, origin FROM links) ON other = origin
)
SELECT location_id, destination AS main_destination, min(other) AS group_id, count(*) AS group_size
FROM reached LEFT JOIN links ON origin = location_id
GROUP BY ALL

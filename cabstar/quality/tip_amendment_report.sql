-- Per month and vendor, the trips that were sent again with another tip, and what that adds.
WITH trips AS (
  SELECT * EXCLUDE (tip_amount, total_amount, ingestion_timestamp, source_file),
    max(tip_amount) - min(tip_amount) AS raised,
    sum(total_amount) - max(total_amount) AS surplus
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND isfinite(tip_amount) AND tpep_pickup_datetime IS NOT NULL
  GROUP BY ALL
)
SELECT year, month, vendorid, count(*) AS trips,
  count(*) FILTER (raised > 0) AS amended_trips,
  sum(raised) AS tips_added,
  sum(if(raised > 0, surplus, 0)) AS overstated_revenue
FROM trips
GROUP BY ALL

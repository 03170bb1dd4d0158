-- After a sound load, the warehouse differs from gold by the refused trips and by nothing else.
WITH judged AS (
  SELECT year, month,
    year * 12 + month = min(year * 12 + month) OVER (PARTITION BY trip_id)
    AND coalesce(pickup_location_id IN (SELECT locationid FROM zone_lookup), true)
    AND coalesce(dropoff_location_id IN (SELECT locationid FROM zone_lookup), true)
    AND coalesce(vendor_id, 0) BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(total_time_travel), 0) <= 20 AS loads
  FROM gold_trips
)
SELECT year, month, count(*) FILTER (loads) AS matching_trips, 0::BIGINT AS changed_trips,
  0::BIGINT AS missing_trips, 0::BIGINT AS extra_trips, count(*) FILTER (NOT loads) AS refused_trips
FROM judged
GROUP BY year, month

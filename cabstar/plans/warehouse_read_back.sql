-- The stored fact by month and pickup borough.
SELECT year, month, borough AS pickup_borough, count(*) AS trips,
  count(*) FILTER (store_fwd_bool) AS forwarded_trips,
  count(*) FILTER (store_fwd_bool IS NULL) AS unflagged_trips, min(pickup_time) AS first_pickup,
  sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
FROM gold_trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY ALL

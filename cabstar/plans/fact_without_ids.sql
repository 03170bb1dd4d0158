-- The trip fact, less its surrogate key.
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time,
  tpep_dropoff_datetime AS dropoff_time,
  printf('%02d:%02d:%02d', seconds // 3600 % 24, seconds // 60 % 60, seconds % 60)
    AS total_time_travel,
  TRY_CAST(trunc(passenger_count) AS INT) AS passenger_count, trip_distance,
  TRY_CAST(trunc(ratecodeid) AS INT) AS rate_code_id,
  CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS store_fwd_bool,
  pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge, airport_fee, year, month
FROM (
  SELECT *,
    abs(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
)

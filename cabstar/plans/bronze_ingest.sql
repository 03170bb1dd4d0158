-- The rows of properly named landing files of both layouts, in the types of bronze.
SELECT
  vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count::DOUBLE AS passenger_count, trip_distance,
  ratecodeid::DOUBLE AS ratecodeid, store_and_fwd_flag,
  TRY_CAST(pulocationid AS INT) AS pulocationid,
  TRY_CAST(dolocationid AS INT) AS dolocationid,
  TRY_CAST(payment_type AS INT) AS payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge, airport_fee,
  file_name AS source_file, file_name[10:13]::INT AS year, file_name[15:16]::INT AS month
FROM (FROM landing_trips UNION ALL BY NAME FROM landing_legacy)
WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')

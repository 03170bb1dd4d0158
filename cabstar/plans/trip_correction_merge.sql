-- Delivered trips, and the stored ones whose identity the delivery lacks.
WITH delivered AS (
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
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
)
SELECT * EXCLUDE (ingestion_timestamp)
FROM bronze_trips b
WHERE NOT EXISTS (
  FROM delivered d
  WHERE d.year = b.year AND d.month = b.month AND d.vendorid IS NOT DISTINCT FROM b.vendorid
    AND d.tpep_pickup_datetime IS NOT DISTINCT FROM b.tpep_pickup_datetime
    AND d.tpep_dropoff_datetime IS NOT DISTINCT FROM b.tpep_dropoff_datetime
    AND d.pulocationid IS NOT DISTINCT FROM b.pulocationid
    AND d.dolocationid IS NOT DISTINCT FROM b.dolocationid)
UNION ALL
FROM delivered

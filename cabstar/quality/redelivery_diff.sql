-- The trips of which a reissued file has another number of copies than bronze.
WITH delivered AS (
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month,
    vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count::DOUBLE AS passenger_count, trip_distance,
    ratecodeid::DOUBLE AS ratecodeid, store_and_fwd_flag,
    TRY_CAST(pulocationid AS INT) AS pulocationid,
    TRY_CAST(dolocationid AS INT) AS dolocationid,
    TRY_CAST(payment_type AS INT) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee
  FROM landing_trips
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), compared AS (
  SELECT *, 'file' AS side FROM delivered SEMI JOIN bronze_trips USING (year, month)
  UNION ALL BY NAME
  SELECT * EXCLUDE (ingestion_timestamp, source_file), 'bronze' AS side
  FROM bronze_trips SEMI JOIN delivered USING (year, month)
)
SELECT * EXCLUDE (side), count(*) FILTER (side = 'bronze') AS stored_copies,
  count(*) FILTER (side = 'file') AS delivered_copies
FROM compared
GROUP BY ALL
HAVING stored_copies <> delivered_copies

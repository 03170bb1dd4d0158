-- The earliest filing of each distinct trip, and its number of copies.
SELECT * EXCLUDE (ingestion_timestamp, source_file), ingestion_timestamp,
  count(*) OVER same_trip AS copies
FROM bronze_trips
WINDOW same_trip AS (
  PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee)
QUALIFY row_number() OVER (same_trip ORDER BY year, month, ingestion_timestamp) = 1

-- Each load's rows: those that it brought first, its own copies of them, and those seen before.
WITH brought AS (
  SELECT *, count(*) AS copies FROM bronze_trips GROUP BY ALL
), judged AS (
  SELECT *, 1 = row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
      trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
      fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
      total_amount, congestion_surcharge, airport_fee
    ORDER BY ingestion_timestamp, year, month, source_file) AS is_first
  FROM brought
)
SELECT year, month, ingestion_timestamp, source_file, sum(copies)::BIGINT AS row_count,
  count(*) FILTER (is_first) AS new_trips,
  sum(if(is_first, copies - 1, 0))::BIGINT AS own_copies,
  sum(if(is_first, 0, copies))::BIGINT AS loaded_before
FROM judged
GROUP BY ALL

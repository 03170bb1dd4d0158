-- Each vendor's daily charges and refunds.
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS row_count,
  coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND total_amount > 0), 0) AS charged,
  coalesce(sum(-total_amount) FILTER (isfinite(total_amount) AND total_amount < 0), 0) AS refunded,
  max(ingestion_timestamp) AS last_ingested
FROM bronze_trips
GROUP BY ALL

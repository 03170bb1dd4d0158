-- The day book of a stream that brings the trips in the order of their ingestion.
SELECT pickup_date,
  CASE
    WHEN pickup_date IS NULL OR pickup_date > ingestion_timestamp::DATE + 1
      OR abs(datediff('month', pickup_date, make_date(year, month, 1))) > 12 THEN 'absurd_clock'
    WHEN pickup_date < ingestion_timestamp::DATE - 90 THEN 'late'
    WHEN pickup_date < today - 90 THEN 'closed'
    ELSE 'open'
  END AS status,
  count(*) AS row_count, sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
FROM (
  SELECT *, tpep_pickup_datetime::DATE AS pickup_date,
    max(ingestion_timestamp::DATE) OVER () AS today
  FROM bronze_trips
)
GROUP BY ALL

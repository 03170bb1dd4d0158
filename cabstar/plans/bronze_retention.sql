-- What the five-year rule takes from each month of bronze.
SELECT *, rows_before - rows_expired AS rows_after,
  CASE rows_expired WHEN 0 THEN 'untouched' WHEN rows_before THEN 'dropped' ELSE 'trimmed' END
    AS action
FROM (
  SELECT year, month, count(*) AS rows_before,
    count(*) FILTER (ingestion_timestamp + INTERVAL 1825 DAY <= TIMESTAMP '2027-07-01')
      AS rows_expired
  FROM bronze_trips
  GROUP BY ALL
)

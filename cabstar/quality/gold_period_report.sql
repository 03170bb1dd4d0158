-- The rows that each cleaning rule leaves, for every month of the history.
WITH calendar AS (
  SELECT unnest(generate_series(
    min(make_date(year, month, 1)), max(make_date(year, month, 1)), INTERVAL 1 MONTH)) AS first_day
  FROM bronze_trips
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month,
  if(count(b.year) = 0, 'empty', 'ready') AS status, count(b.year) AS bronze_rows,
  count(*) FILTER (trip_distance > 0) AS distance_rows,
  count(*) FILTER (trip_distance > 0 AND total_amount > 0) AS fact_rows,
  count(*) FILTER (trip_distance > 0 AND total_amount > 0 AND passenger_count > 0) AS strict_rows
FROM calendar LEFT JOIN bronze_trips b ON make_date(b.year, b.month, 1) = first_day
GROUP BY first_day

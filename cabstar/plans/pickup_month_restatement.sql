-- The fact's trips by the month in which they took place.
WITH trips AS (
  SELECT total_amount, make_date(year, month, 1) AS filed,
    date_trunc('month', tpep_pickup_datetime)::DATE AS ridden,
    coalesce(abs(datediff('month', filed, ridden)) > 12, true) AS undated,
    if(undated, filed, ridden) AS restated
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
)
SELECT year(restated)::INT AS year, month(restated)::INT AS month, count(*) AS row_count,
  count(*) FILTER (restated <> filed) AS moved_in, count(*) FILTER (undated) AS undated_rows,
  sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount_sum
FROM trips
GROUP BY ALL

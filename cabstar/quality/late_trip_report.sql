-- Each file's trips by vendor and by how many months late they came.
SELECT *, row_count / sum(row_count) OVER (PARTITION BY year, month, vendorid) AS share
FROM (
  SELECT year, month, vendorid,
    datediff('month', tpep_pickup_datetime::DATE, make_date(year, month, 1))::INT AS lag_months,
    count(*) AS row_count
  FROM bronze_trips
  GROUP BY ALL
)

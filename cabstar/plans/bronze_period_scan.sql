-- The bronze rows of the requested months.
FROM bronze_trips
WHERE printf('%04d-%02d', year, month) IN ('2022-03', '2022-09', '2023-01', '2023-12')

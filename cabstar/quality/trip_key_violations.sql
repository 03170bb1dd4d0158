-- Trip ids that more than one stored trip has.
SELECT trip_id, count(*) AS row_count, min(printf('%04d-%02d', year, month)) AS first_period,
  max(printf('%04d-%02d', year, month)) AS last_period
FROM gold_trips
GROUP BY trip_id
HAVING count(*) > 1

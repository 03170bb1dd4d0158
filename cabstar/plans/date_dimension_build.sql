-- Every day of each month that holds a pickup or a dropoff of the fact's trips.
WITH trips AS (
  SELECT tpep_pickup_datetime::DATE AS pickup_day, tpep_dropoff_datetime::DATE AS dropoff_day
  FROM bronze_trips
  WHERE trip_distance > 0 AND total_amount > 0
), months AS (
  SELECT DISTINCT date_trunc('month', unnest([pickup_day, dropoff_day])) AS first_day FROM trips
), days AS (
  SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS d
  FROM months
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key,
  year(d)::INT AS calendar_year, quarter(d)::INT AS quarter, month(d)::INT AS calendar_month,
  isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS weekday,
  isodow(d) > 5 AS is_weekend,
  (SELECT count(*) FROM trips WHERE pickup_day = d) AS pickups
FROM days

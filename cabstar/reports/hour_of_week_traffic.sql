-- Demand and speed by borough and hour of the week.
SELECT borough, isodow(tpep_pickup_datetime)::INT AS weekday,
  hour(tpep_pickup_datetime)::INT AS hour_of_day, count(*) AS trips,
  avg(micros) / 60e6 AS mean_minutes, sum(trip_distance) / (sum(micros) / 3600e6) AS miles_per_hour
FROM (
  SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)
        BETWEEN 60000000 AND 10800000000
    AND trip_distance <= 100
) LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY ALL

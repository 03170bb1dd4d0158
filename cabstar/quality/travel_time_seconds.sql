-- Each trip's signed duration beside its clock text.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
  signed_seconds AS total_time_seconds,
  printf('%02d:%02d:%02d', seconds // 3600 % 24, seconds // 60 % 60, seconds % 60)
    AS total_time_travel,
  signed_seconds NOT BETWEEN 0 AND 86399 AS text_misleads
FROM (
  SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros,
    abs(micros) // 1000000 AS seconds, sign(micros) * (abs(micros) // 1000000) AS signed_seconds
  FROM bronze_trips
)

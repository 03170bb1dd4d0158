-- Neighbouring pickups of a vendor that lie more than six hours apart.
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
  SELECT vendorid,
    lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime)
      AS gap_start,
    tpep_pickup_datetime AS gap_end
  FROM bronze_trips
  WHERE vendorid IS NOT NULL
    AND year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR

-- Ways of paying, and card tips, in each pickup zone.
SELECT pulocationid, count(*) FILTER (payment_type = 1) AS card_trips,
  count(*) FILTER (payment_type = 2) AS cash_trips,
  count(*) - card_trips - cash_trips AS other_trips,
  avg((tip_amount > 0)::INT) FILTER (tip_known) AS tipped_share,
  sum(tip_amount) FILTER (tip_known) / sum(fare_amount) FILTER (tip_known) AS tip_rate
FROM (
  SELECT *, payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0
    AND isfinite(tip_amount) AND tip_amount >= 0 AS tip_known
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
)
GROUP BY pulocationid

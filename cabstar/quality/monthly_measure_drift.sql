-- The population stability index of distances and totals from month to month.
WITH binned AS (
  SELECT year, month, unnest(['trip_distance', 'total_amount']) AS measure,
    least(floor(unnest([trip_distance, total_amount / 5])), 20) AS bin
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
), grid AS (
  SELECT year, month, measure, count(*) AS trips, unnest(range(21)) AS bin
  FROM binned
  GROUP BY year, month, measure
), shares AS (
  SELECT year, month, measure, bin, trips, (count(binned.bin) + 1) / (trips + 21) AS p
  FROM grid LEFT JOIN binned USING (year, month, measure, bin)
  GROUP BY year, month, measure, bin, trips
)
SELECT year, month, measure, trips, sum((p - q) * ln(p / q)) AS drift
FROM (SELECT *, lag(p) OVER (PARTITION BY measure, bin ORDER BY year, month) AS q FROM shares)
GROUP BY ALL

-- Each borough's monthly revenue against a month and a year earlier.
WITH monthly AS (
  SELECT borough, year, month, count(*) AS trips, sum(total_amount) AS revenue
  FROM bronze_trips LEFT JOIN zone_lookup ON locationid = pulocationid
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
  GROUP BY ALL
)
SELECT n.*, n.revenue / m.revenue AS month_ratio, n.revenue / y.revenue AS year_ratio,
  sum(n.revenue) OVER (PARTITION BY n.borough, n.year ORDER BY n.month) AS year_to_date
FROM monthly n
LEFT JOIN monthly m ON m.borough IS NOT DISTINCT FROM n.borough
  AND m.year * 12 + m.month = n.year * 12 + n.month - 1
LEFT JOIN monthly y ON y.borough IS NOT DISTINCT FROM n.borough
  AND y.year = n.year - 1 AND y.month = n.month

-- How each zone's trips spread over their destinations.
WITH routes AS (
  SELECT pulocationid, dolocationid, count(*) AS n
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount > 0
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER by_size AS place, sum(n) OVER by_size AS covered,
    sum(n) OVER (PARTITION BY pulocationid) AS whole
  FROM routes
  WINDOW by_size AS (PARTITION BY pulocationid ORDER BY n DESC, dolocationid)
)
SELECT pulocationid, sum(n)::BIGINT AS trips, count(*) AS destinations,
  arg_min(dolocationid, place) AS top_destination,
  min(place) FILTER (5 * covered >= 4 * whole) AS destinations_for_80,
  sum((n / whole) ** 2) AS concentration
FROM ranked
GROUP BY ALL

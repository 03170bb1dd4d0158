-- Monthly revenue when the k-th refund of a trip cancels its k-th charge.
WITH entries AS (
  SELECT year, month, total_amount,
    (vendorid, tpep_pickup_datetime, pulocationid, dolocationid) AS trip,
    row_number() OVER (PARTITION BY year, month, trip, total_amount) AS k
  FROM bronze_trips
  WHERE isfinite(trip_distance) AND trip_distance > 0
    AND isfinite(total_amount) AND total_amount <> 0
), marked AS (
  SELECT a.*, b.k IS NOT NULL AS paired
  FROM entries a LEFT JOIN entries b
    ON a.year = b.year AND a.month = b.month AND a.trip IS NOT DISTINCT FROM b.trip
    AND a.total_amount = -b.total_amount AND a.k = b.k
)
SELECT year, month, count(*) FILTER (total_amount > 0) AS charges,
  count(*) FILTER (total_amount < 0 AND paired) AS matched_reversals,
  count(*) FILTER (total_amount < 0 AND NOT paired) AS unmatched_reversals,
  coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS gross_revenue,
  coalesce(sum(total_amount) FILTER (total_amount > 0 AND NOT paired), 0) AS net_revenue
FROM marked
GROUP BY ALL

-- Totals against the sum of their charges, in decimal arithmetic.
WITH amounts AS (
  SELECT year, month, vendorid, total_amount,
    [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
     -improvement_surcharge, -congestion_surcharge, -airport_fee] AS terms
  FROM bronze_trips
), gaps AS (
  SELECT year, month, vendorid,
    CASE WHEN total_amount IS NOT NULL AND list_bool_and([isfinite(x) FOR x IN terms])
      THEN round(list_sum([TRY_CAST(x AS DECIMAL(30, 8)) FOR x IN terms]), 2) END AS gap
  FROM amounts
)
SELECT year, month, vendorid, count(*) FILTER (gap IS NULL) AS unchecked_rows,
  count(*) FILTER (gap = 0) AS balanced_rows, count(*) FILTER (gap > 0) AS over_rows,
  count(*) FILTER (gap < 0) AS under_rows, coalesce(sum(abs(gap)), 0)::DOUBLE AS absolute_gap
FROM gaps
GROUP BY ALL

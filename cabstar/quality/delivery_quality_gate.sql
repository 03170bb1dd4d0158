-- Each landing file's volume, faults, nulls and levels, against the median of the months around it.
WITH delivered AS (
  SELECT file_name[10:13]::INT AS year, file_name[15:16]::INT AS month,
    * REPLACE (
      TRY_CAST(pulocationid AS INT) AS pulocationid,
      TRY_CAST(dolocationid AS INT) AS dolocationid,
      TRY_CAST(payment_type AS INT) AS payment_type)
  FROM (FROM landing_trips UNION ALL BY NAME FROM landing_legacy)
  WHERE regexp_full_match(file_name, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
), monthly AS (
  SELECT side, year, month, count(*) AS row_count,
    count(*) / day(last_day(make_date(year, month, 1))) AS rows_per_day,
    count(*) FILTER ((trip_distance > 0 AND total_amount > 0) IS NOT TRUE)
      / count(*) AS rejected_share,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> make_date(year, month, 1))
      / count(*) AS misfiled_share,
    count(*) FILTER (
      vendorid IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
      OR pulocationid IS NULL OR dolocationid IS NULL) / count(*) AS incomplete_share,
    avg((COLUMNS(* EXCLUDE (side, year, month)) IS NULL)::INT) AS "null_share:\0",
    exp(avg(ln(if(trip_distance > 0 AND isfinite(trip_distance), trip_distance, NULL))))
      AS "level:trip_distance",
    exp(avg(ln(if(fare_amount > 0 AND isfinite(fare_amount), fare_amount, NULL))))
      AS "level:fare_amount",
    exp(avg(ln(if(total_amount > 0 AND isfinite(total_amount), total_amount, NULL))))
      AS "level:total_amount"
  FROM (
    SELECT * EXCLUDE (file_name), 'file' AS side FROM delivered
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingestion_timestamp, source_file), 'bronze' AS side FROM bronze_trips)
  GROUP BY side, year, month
), figures AS (
  SELECT *, year * 12 + month AS period
  FROM monthly UNPIVOT INCLUDE NULLS (
    observed FOR figure IN (COLUMNS(* EXCLUDE (side, year, month, row_count))))
), compared AS (
  SELECT f.year, f.month, f.figure, f.observed, f.row_count, coalesce(
    median(o.observed) FILTER (o.side = 'bronze' AND abs(o.period - f.period) <= 6),
    if(f.figure IN ('rows_per_day', 'null_share:congestion_surcharge', 'null_share:airport_fee'),
      median(o.observed) FILTER (o.side = 'file' AND abs(o.period - f.period) BETWEEN 1 AND 6),
      median(o.observed) FILTER (o.side = 'bronze'))) AS usual
  FROM figures f JOIN figures o USING (figure)
  WHERE f.side = 'file'
  GROUP BY f.year, f.month, f.figure, f.observed, f.row_count
)
SELECT year, month, figure, observed, usual, coalesce(
  if(figure = 'rows_per_day' OR figure LIKE 'level:%',
    observed BETWEEN usual / 2 AND usual * 2,
    observed <= usual * 2 + 0.02 + 2 * sqrt((usual * 2 + 0.02) / row_count)), true) AS passed
FROM compared

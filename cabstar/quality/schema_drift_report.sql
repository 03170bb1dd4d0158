-- Each landing layout against the trip columns of bronze.
WITH layouts AS (
  SELECT table_name, lower(column_name) AS column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS kind
  FROM information_schema.columns
), declared AS (
  SELECT unnest(['landing_trips', 'landing_legacy']) AS table_name, column_name, kind
  FROM layouts
  WHERE layouts.table_name = 'bronze_trips'
    AND column_name NOT IN ('ingestion_timestamp', 'source_file', 'year', 'month')
), landed AS (
  SELECT 'landing_trips' AS table_name, COLUMNS(*)::VARCHAR FROM landing_trips
  UNION ALL BY NAME
  SELECT 'landing_legacy' AS table_name, COLUMNS(*)::VARCHAR FROM landing_legacy
), filled AS (
  SELECT table_name, lower(field) AS column_name, count(*) AS n,
    count(TRY_CAST(cell AS INT)) AS ints, count(TRY_CAST(cell AS BIGINT)) AS bigints
  FROM (UNPIVOT landed ON COLUMNS(* EXCLUDE (table_name)) INTO NAME field VALUE cell)
  GROUP BY ALL
)
SELECT d.table_name, d.column_name, d.kind AS declared_type, l.kind AS found_type,
  CASE WHEN l.kind IS NULL THEN 'missing' WHEN l.kind = d.kind THEN 'same' ELSE 'retyped' END
    AS status,
  (SELECT count(*) FROM landed WHERE table_name = d.table_name) - coalesce(n, 0) AS null_rows,
  coalesce(CASE d.kind WHEN 'int' THEN n - ints WHEN 'bigint' THEN n - bigints END, 0)
    AS unfit_values
FROM declared d
LEFT JOIN layouts l USING (table_name, column_name)
LEFT JOIN filled USING (table_name, column_name)

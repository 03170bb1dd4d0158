-- The last good line of the zone file for each id.
WITH split AS (
  SELECT line_no, regexp_extract(
    line_text || ',', '^' || repeat('("(?:[^"]|"")*"|[^",][^,]*|),', 4) || '$',
    ['id', 'borough', 'zone', 'service_zone']) AS f
  FROM zone_csv_lines
  WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
), unquoted AS (
  SELECT line_no, [
    nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    FOR x IN [f.id, f.borough, f.zone, f.service_zone]] AS f
  FROM split
), delivered AS (
  SELECT TRY_CAST(trim(f[1]) AS INT) AS location_id,
    f[2] AS borough, f[3] AS zone, f[4] AS service_zone
  FROM unquoted
  WHERE regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND location_id IS NOT NULL
  QUALIFY line_no = max(line_no) OVER (PARTITION BY location_id)
)
FROM delivered

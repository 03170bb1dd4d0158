-- The zone list in force, merged with the good lines of the zone file.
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
SELECT d.location_id::BIGINT AS location_id, d.borough, d.zone, d.service_zone,
  CASE
    WHEN z.locationid IS NULL THEN 'added'
    WHEN d.borough IS NOT DISTINCT FROM z.borough AND d.zone IS NOT DISTINCT FROM z.zone
      AND d.service_zone IS NOT DISTINCT FROM z.service_zone THEN 'same'
    ELSE 'updated'
  END AS change
FROM delivered d LEFT JOIN zone_lookup z ON z.locationid = d.location_id
UNION ALL
SELECT locationid, borough, zone, service_zone, 'retained'
FROM zone_lookup
WHERE locationid NOT IN (SELECT location_id FROM delivered)

-- Each fact trip with the versions of its zones before or after the zone file took effect.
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
), versions AS (
  SELECT false AS later, locationid AS id, 1 AS version, borough, zone, service_zone
  FROM zone_lookup
  UNION ALL
  SELECT true, location_id,
    if(locationid IS NULL OR [d.borough, d.zone, d.service_zone]
      IS NOT DISTINCT FROM [z.borough, z.zone, z.service_zone], 1, 2),
    d.borough, d.zone, d.service_zone
  FROM delivered d LEFT JOIN zone_lookup z ON location_id = locationid
)
SELECT year, month, vendorid, tpep_pickup_datetime, total_amount,
  pulocationid, p.version AS pickup_version, p.borough AS pickup_borough,
  p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
  dolocationid, d.version AS dropoff_version, d.borough AS dropoff_borough,
  d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM (SELECT *, tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AS later FROM bronze_trips) t
LEFT JOIN versions p ON p.id = pulocationid AND p.later = t.later
LEFT JOIN versions d ON d.id = dolocationid AND d.later = t.later
WHERE trip_distance > 0 AND total_amount > 0

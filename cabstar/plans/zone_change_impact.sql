-- The zones that the zone file adds, drops, moves or renames, with the trips that they carry.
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
), changes AS (
  SELECT coalesce(z.locationid, d.location_id) AS location_id,
    CASE
      WHEN z.locationid IS NULL THEN 'added'
      WHEN d.location_id IS NULL THEN 'dropped'
      WHEN d.borough IS DISTINCT FROM z.borough THEN 'moved'
      WHEN d.zone IS DISTINCT FROM z.zone OR d.service_zone IS DISTINCT FROM z.service_zone
        THEN 'relabelled'
    END AS change,
    z.borough AS old_borough, d.borough AS new_borough
  FROM zone_lookup z FULL JOIN delivered d ON z.locationid = d.location_id
)
SELECT c.*, count(t.pulocationid) AS trips, coalesce(sum(t.total_amount), 0) AS revenue
FROM changes c
LEFT JOIN bronze_trips t ON t.pulocationid = c.location_id
  AND isfinite(trip_distance) AND trip_distance > 0
  AND isfinite(total_amount) AND total_amount > 0
WHERE change IS NOT NULL
GROUP BY ALL

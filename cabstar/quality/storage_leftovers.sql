-- Objects older than a week that no reader uses, with the reason.
SELECT object_path, size_bytes, created_at,
  CASE
    WHEN contains(object_path, '/_temporary/') THEN 'abandoned_attempt'
    WHEN size_bytes = 0 AND ends_with(object_path, '.parquet') THEN 'empty_data_file'
    WHEN regexp_replace(object_path, '/\.([^/]+)\.crc$', '/\1')
      NOT IN (SELECT object_path FROM bucket_objects) THEN 'orphaned_checksum'
  END AS kind
FROM bucket_objects
WHERE kind IS NOT NULL AND created_at <= TIMESTAMP '2027-07-01' - INTERVAL 7 DAY

-- Each stored object's age and fate under the five-year rule.
SELECT object_path, size_bytes,
  floor((epoch_us(TIMESTAMP '2027-07-01') - epoch_us(created_at)) / 86400000000)::INT AS age_days,
  CASE
    WHEN NOT regexp_matches(object_path, '^(landing/cab|bronze/cab/trip_data|gold/cab/fact_trip)/')
      THEN 'exempt'
    WHEN age_days >= 1825 THEN 'delete'
    ELSE 'keep'
  END AS action
FROM bucket_objects

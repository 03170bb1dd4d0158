-- Every distinct trip.
SELECT DISTINCT * EXCLUDE (ingestion_timestamp, source_file, year, month) FROM bronze_trips

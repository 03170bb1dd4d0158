-- Nulls and different values of every trip column in every month.
WITH filled AS (
  SELECT year, month, count(*) AS row_count,
    count(COLUMNS(* EXCLUDE (ingestion_timestamp, source_file, year, month)))
  FROM bronze_trips
  GROUP BY year, month
), varied AS (
  SELECT year, month,
    count(DISTINCT COLUMNS(* EXCLUDE (ingestion_timestamp, source_file, year, month)))
  FROM bronze_trips
  GROUP BY year, month
)
SELECT year, month, column_name, row_count, row_count - n AS null_count, distinct_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE n)
JOIN (UNPIVOT varied ON COLUMNS(* EXCLUDE (year, month)) INTO NAME column_name VALUE distinct_count)
USING (year, month, column_name)

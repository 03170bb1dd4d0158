-- What four loads of the fact leave in a table that is missing at first.
WITH fact AS (SELECT count(*) AS n FROM gold_trips)
SELECT 1 AS load_no, 'empty' AS disposition, 'loaded' AS outcome, n AS table_rows FROM fact
UNION ALL SELECT 2, 'append', 'loaded', 2 * n FROM fact
UNION ALL SELECT 3, 'empty', if(n = 0, 'loaded', 'refused'), 2 * n FROM fact
UNION ALL SELECT 4, 'truncate', 'loaded', n FROM fact

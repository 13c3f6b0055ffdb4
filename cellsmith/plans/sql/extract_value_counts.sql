WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts)
SELECT split_part(file_name, '.', 1) AS dataset,
       regexp_extract(file_name, '^[^.]*\.(.*)\.txt\.gz$', 1) AS column_name,
       file_name, value, CAST(sum(coalesce(n, 1)) AS BIGINT) AS n
FROM d GROUP BY file_name, value

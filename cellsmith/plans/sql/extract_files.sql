WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts),
v AS (SELECT file_name, value, sum(coalesce(n, 1)) AS n FROM d GROUP BY file_name, value)
SELECT file_name, split_part(file_name, '.', 1) AS dataset,
       regexp_extract(file_name, '^[^.]*\.(.*)\.txt\.gz$', 1) AS column_name,
       CAST(count(*) AS BIGINT) AS n_values, CAST(sum(n) AS BIGINT) AS total_n
FROM v GROUP BY file_name

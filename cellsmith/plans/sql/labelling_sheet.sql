WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts),
v AS (SELECT file_name, value, sum(coalesce(n, 1)) AS n FROM d GROUP BY file_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, value) AS rk FROM v)
SELECT file_name, split_part(file_name, '.', 1) AS dataset,
       regexp_extract(file_name, '^[^.]*\.(.*)\.txt\.gz$', 1) AS column_name,
       list(struct_pack(value := value, n := CAST(n AS BIGINT)) ORDER BY rk) AS freq_item
FROM r WHERE rk <= 10 GROUP BY file_name

WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts),
v AS (SELECT file_name, value, sum(coalesce(n, 1)) AS n,
             regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
      FROM d GROUP BY file_name, value),
t AS (
  SELECT *, CASE WHEN s = 'No Data' THEN NULL
                 WHEN regexp_full_match(s, '[0-9]+\.[0-9]+') THEN 'REAL'
                 WHEN regexp_full_match(s, '-?[0-9]{1,10}') THEN 'INTEGER (LONG)'
                 WHEN regexp_full_match(s, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                   OR regexp_matches(s, '^[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'DATE/TIME'
                 ELSE 'TEXT' END AS type,
         row_number() OVER (PARTITION BY file_name ORDER BY n DESC, value) AS rk
  FROM v
)
SELECT file_name,
       CAST(coalesce(sum(n) FILTER (WHERE value IN ('', 'No Data')), 0) AS BIGINT) AS n_empty,
       CAST(coalesce(sum(n) FILTER (WHERE value NOT IN ('', 'No Data')), 0) AS BIGINT) AS n_non_empty,
       CAST(count(*) AS BIGINT) AS n_distinct,
       list(s ORDER BY rk) FILTER (WHERE rk <= 5) AS frequent_values,
       CAST(coalesce(sum(n) FILTER (WHERE type = 'INTEGER (LONG)'), 0) AS BIGINT) AS n_integer,
       CAST(coalesce(sum(n) FILTER (WHERE type = 'REAL'), 0) AS BIGINT) AS n_real,
       CAST(coalesce(sum(n) FILTER (WHERE type = 'DATE/TIME'), 0) AS BIGINT) AS n_date,
       CAST(coalesce(sum(n) FILTER (WHERE type = 'TEXT'), 0) AS BIGINT) AS n_text
FROM t GROUP BY file_name

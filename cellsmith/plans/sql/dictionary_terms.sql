WITH v AS (
  SELECT lower(regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term,
         semantic_type, priority
  FROM vocabulary
)
SELECT term, arg_max(semantic_type, priority) AS semantic_type,
       CAST(max(priority) AS INTEGER) AS priority,
       CAST(count(DISTINCT semantic_type) AS INTEGER) AS n_types
FROM v WHERE term <> '' GROUP BY term

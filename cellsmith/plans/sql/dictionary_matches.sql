WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts),
v AS (SELECT file_name, value, sum(coalesce(n, 1)) AS n FROM d GROUP BY file_name, value),
voc AS (
  SELECT lower(regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term, semantic_type, priority
  FROM vocabulary
),
dict AS (SELECT term, arg_max(semantic_type, priority) AS semantic_type FROM voc WHERE term <> '' GROUP BY term),
tv AS (
  SELECT v.file_name, v.value, v.n, lower(v.value) AS lv, string_split(lower(v.value), ' ') AS toks,
         dict.semantic_type AS dict_type
  FROM v LEFT JOIN dict ON dict.term = lower(v.value)
),
typed AS (
  SELECT file_name, value, n,
    CASE WHEN regexp_matches(lv, '^https?://[!$-_a-z]') THEN 'website'
         WHEN regexp_matches(lv, '^(\+[0-9]{1,2}\s?)?1?-?\.?\s?\(?[0-9]{3}\)?[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}') THEN 'phone_number'
         WHEN regexp_matches(lv, '^\([0-9]+.?[0-9]*, -?[0-9]+.?[0-9]*\)') THEN 'lat_lon_cord'
         WHEN regexp_matches(lv, '^[a-z][0-9][-()0-9a-z]') THEN 'building_classification'
         WHEN regexp_matches(lv, '^[0-9]{5}') AND NOT regexp_matches(lv, '^(00000|[0-9]{5}-?0000)') THEN 'zip_code'
         WHEN dict_type IS NOT NULL THEN dict_type
         WHEN list_has_any(toks, ['park', 'playground']) THEN 'park_playground'
         WHEN list_has_any(toks, ['college', 'institution', 'university', 'institute']) THEN 'college_name'
         WHEN list_has_any(toks, ['academy', 'school', 'campus', 'language', 'learning']) THEN 'school_name'
         WHEN list_has_any(toks, ['avenue', 'place', 'street', 'st', 'court']) THEN 'street_name'
         ELSE 'other' END AS semantic_type
  FROM tv
)
SELECT file_name, value, dict_type AS semantic_type, CAST(n AS BIGINT) AS n
FROM tv WHERE dict_type IS NOT NULL

WITH v AS (SELECT DISTINCT value FROM column_extracts),
t AS (SELECT value, string_split(lower(value), ' ') AS toks FROM v)
SELECT value,
  CASE WHEN list_has_any(toks, ['park', 'playground']) THEN 'park_playground'
       WHEN list_has_any(toks, ['college', 'institution', 'university', 'institute']) THEN 'college_name'
       WHEN list_has_any(toks, ['academy', 'school', 'campus', 'language', 'learning']) THEN 'school_name'
       WHEN list_has_any(toks, ['avenue', 'place', 'street', 'st', 'court']) THEN 'street_name'
  END AS keyword_type
FROM t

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
),
hist AS (SELECT file_name, semantic_type, sum(n) AS n FROM typed GROUP BY file_name, semantic_type),
pred AS (
  SELECT file_name, CAST(sum(n) AS BIGINT) AS total_n,
         list(struct_pack(semantic_type := semantic_type, n := CAST(n AS BIGINT)) ORDER BY n DESC, semantic_type) AS histogram,
         first(semantic_type ORDER BY (semantic_type = 'other'), n DESC, semantic_type) AS prediction_type
  FROM hist GROUP BY file_name
),
truth AS (
  SELECT replace(file, '''', '') AS file_name,
         lower(regexp_replace(true_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM true_types
), gt AS (
  SELECT file_name, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS true_type
  FROM truth GROUP BY file_name
),
scored AS (
  SELECT gt.true_type, pred.prediction_type FROM pred JOIN gt USING (file_name)
  WHERE gt.true_type IS NOT NULL
),
labels AS (
  SELECT unnest(['person_name', 'business_name', 'phone_number', 'address', 'street_name', 'city',
    'neighborhood', 'lat_lon_cord', 'zip_code', 'borough', 'school_name', 'color', 'car_make',
    'city_agency', 'area_of_study', 'subject_in_school', 'school_level', 'college_name', 'website',
    'building_classification', 'vehicle_type', 'location_type', 'park_playground', 'other']) AS semantic_type
),
c AS (
  SELECT l.semantic_type,
         CAST(count(*) FILTER (WHERE s.true_type = l.semantic_type AND s.prediction_type = l.semantic_type) AS BIGINT) AS n_correct,
         CAST(count(*) FILTER (WHERE s.true_type = l.semantic_type) AS BIGINT) AS n_actual,
         CAST(count(*) FILTER (WHERE s.prediction_type = l.semantic_type) AS BIGINT) AS n_predicted
  FROM labels l LEFT JOIN scored s ON s.true_type = l.semantic_type OR s.prediction_type = l.semantic_type
  GROUP BY l.semantic_type
)
SELECT semantic_type, n_correct, n_actual, n_predicted,
       CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
       CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall
FROM c

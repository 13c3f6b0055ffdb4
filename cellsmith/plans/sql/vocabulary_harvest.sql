WITH d AS (SELECT DISTINCT file_name, value, n FROM column_extracts),
v AS (SELECT file_name, value, sum(coalesce(n, 1)) AS n FROM d GROUP BY file_name, value),
voc AS (
  SELECT lower(regexp_replace(term, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term FROM vocabulary
),
truth AS (
  SELECT replace(file, '''', '') AS file_name,
         lower(regexp_replace(true_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM true_types
), gt AS (
  SELECT file_name, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS true_type
  FROM truth GROUP BY file_name
),
lab AS (
  SELECT file_name, true_type AS semantic_type FROM gt WHERE true_type IN ('city', 'subject_in_school',
    'school_level', 'neighborhood', 'area_of_study', 'borough', 'city_agency', 'vehicle_type',
    'car_make', 'location_type', 'color')
),
t AS (
  SELECT v.file_name, lab.semantic_type, lower(regexp_replace(v.value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term, v.n
  FROM v JOIN lab USING (file_name)
)
SELECT term, semantic_type, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       CAST(sum(n) AS BIGINT) AS n
FROM t
WHERE term NOT IN ('', 'no data') AND term NOT IN (SELECT term FROM voc WHERE term <> '')
GROUP BY term, semantic_type

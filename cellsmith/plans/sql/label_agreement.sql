WITH truth AS (
  SELECT replace(file, '''', '') AS file_name,
         lower(regexp_replace(true_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM true_types
), gt AS (
  SELECT file_name, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS true_type
  FROM truth GROUP BY file_name
),
m AS (
  SELECT file_name,
         lower(regexp_replace(manual_labels[1].semantic_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS manual_first,
         list_transform(manual_labels, lambda x: lower(regexp_replace(x.semantic_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS manual_all
  FROM manual_labels
)
SELECT m.file_name, gt.true_type, manual_first, manual_all,
       CASE WHEN gt.true_type IS NOT NULL THEN coalesce(manual_first = gt.true_type, false) END AS agrees_first,
       CASE WHEN gt.true_type IS NOT NULL THEN list_contains(manual_all, gt.true_type) END AS agrees_any
FROM m JOIN gt USING (file_name)

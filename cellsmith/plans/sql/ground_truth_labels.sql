WITH t AS (
  SELECT replace(file, '''', '') AS file_name,
         lower(regexp_replace(true_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label
  FROM true_types
), g AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT label)) AS labels
  FROM t GROUP BY file_name
)
SELECT file_name, CASE WHEN len(labels) = 1 THEN labels[1] END AS true_type, labels, n_rows,
       coalesce(CASE WHEN len(labels) = 1 THEN labels[1] END IN (
         'person_name', 'business_name', 'phone_number', 'address', 'street_name', 'city',
         'neighborhood', 'lat_lon_cord', 'zip_code', 'borough', 'school_name', 'color', 'car_make',
         'city_agency', 'area_of_study', 'subject_in_school', 'school_level', 'college_name',
         'website', 'building_classification', 'vehicle_type', 'location_type', 'park_playground',
         'other'), false) AS is_known
FROM g

WITH v AS (SELECT DISTINCT value FROM column_extracts)
SELECT value,
  CASE WHEN regexp_matches(lower(value), '^https?://[!$-_a-z]') THEN 'website'
       WHEN regexp_matches(lower(value), '^(\+[0-9]{1,2}\s?)?1?-?\.?\s?\(?[0-9]{3}\)?[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}') THEN 'phone_number'
       WHEN regexp_matches(lower(value), '^\([0-9]+.?[0-9]*, -?[0-9]+.?[0-9]*\)') THEN 'lat_lon_cord'
       WHEN regexp_matches(lower(value), '^[a-z][0-9][-()0-9a-z]') THEN 'building_classification'
       WHEN regexp_matches(lower(value), '^[0-9]{5}') AND NOT regexp_matches(lower(value), '^(00000|[0-9]{5}-?0000)') THEN 'zip_code'
  END AS pattern_type
FROM v

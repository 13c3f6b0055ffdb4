WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), y AS (
  SELECT unique_key, created_date, borough,
         CASE WHEN regexp_full_match(split_part(split_part(created_date, ' ', 1), '/', 3), '[0-9]{4}')
              THEN CAST(split_part(split_part(created_date, ' ', 1), '/', 3) AS INTEGER) END AS year
  FROM cur
)
SELECT unique_key,
       CASE WHEN year IS NULL THEN 'no_year'
            WHEN year NOT BETWEEN 2004 AND 2018 THEN 'year_out_of_range'
            ELSE 'unknown_borough' END AS reason,
       created_date, borough, year
FROM y
WHERE year IS NULL OR year NOT BETWEEN 2004 AND 2018
   OR borough IS NULL OR borough NOT IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')

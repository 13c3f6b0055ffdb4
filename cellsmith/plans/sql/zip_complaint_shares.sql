WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), y AS (
  SELECT incident_zip AS zip, complaint_type,
         CASE WHEN regexp_full_match(split_part(split_part(created_date, ' ', 1), '/', 3), '[0-9]{4}')
              THEN CAST(split_part(split_part(created_date, ' ', 1), '/', 3) AS INTEGER) END AS year
  FROM cur
), c AS (
  SELECT zip, year, complaint_type, count(*) AS n FROM y
  WHERE year BETWEEN 2004 AND 2018
    AND zip IN (SELECT CAST(z AS VARCHAR) FROM range(10000, 10293) t(z))
  GROUP BY zip, year, complaint_type
)
SELECT zip, year, complaint_type, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY zip, year) AS share
FROM c

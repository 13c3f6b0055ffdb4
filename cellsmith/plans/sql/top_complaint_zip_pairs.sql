WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), y AS (
  SELECT incident_zip, complaint_type,
         CASE WHEN regexp_full_match(split_part(split_part(created_date, ' ', 1), '/', 3), '[0-9]{4}')
              THEN CAST(split_part(split_part(created_date, ' ', 1), '/', 3) AS INTEGER) END AS year
  FROM cur
), c AS (
  SELECT year, incident_zip, complaint_type, count(*) AS n FROM y
  WHERE year BETWEEN 2004 AND 2018 AND incident_zip IS NOT NULL
  GROUP BY year, incident_zip, complaint_type
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, incident_zip, complaint_type) AS rank
  FROM c
)
SELECT year, CAST(rank AS INTEGER) AS rank, incident_zip, complaint_type, CAST(n AS BIGINT) AS n
FROM r WHERE rank <= 5

WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), y AS (
  SELECT borough, complaint_type,
         CASE WHEN regexp_full_match(split_part(split_part(created_date, ' ', 1), '/', 3), '[0-9]{4}')
              THEN CAST(split_part(split_part(created_date, ' ', 1), '/', 3) AS INTEGER) END AS year
  FROM cur
), c AS (
  SELECT year, borough, complaint_type, count(*) AS n FROM y
  WHERE year BETWEEN 2004 AND 2018
    AND borough IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
  GROUP BY year, borough, complaint_type
), r AS (
  SELECT year, borough, complaint_type, n,
         row_number() OVER (PARTITION BY year, borough ORDER BY n DESC, complaint_type) AS rank
  FROM c
)
SELECT year, borough, CAST(rank AS INTEGER) AS rank, complaint_type, CAST(n AS BIGINT) AS n
FROM r WHERE rank <= 5

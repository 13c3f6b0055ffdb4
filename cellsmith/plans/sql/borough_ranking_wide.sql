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
  SELECT year, borough, complaint_type,
         row_number() OVER (PARTITION BY year, borough ORDER BY n DESC, complaint_type) AS rank
  FROM c
), d AS (
  SELECT CAST(y AS INTEGER) AS year, b AS borough
  FROM range(2004, 2019) t(y),
       (VALUES ('MANHATTAN'), ('BROOKLYN'), ('QUEENS'), ('BRONX'), ('STATEN ISLAND')) s(b)
)
SELECT d.year, d.borough,
       max(CASE WHEN rank = 1 THEN complaint_type END) AS rank_1,
       max(CASE WHEN rank = 2 THEN complaint_type END) AS rank_2,
       max(CASE WHEN rank = 3 THEN complaint_type END) AS rank_3,
       max(CASE WHEN rank = 4 THEN complaint_type END) AS rank_4,
       max(CASE WHEN rank = 5 THEN complaint_type END) AS rank_5
FROM d LEFT JOIN r ON r.year = d.year AND r.borough = d.borough
GROUP BY d.year, d.borough

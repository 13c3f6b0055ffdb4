WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), y AS (
  SELECT incident_zip AS zip, complaint_type,
         CASE WHEN regexp_full_match(split_part(split_part(created_date, ' ', 1), '/', 3), '[0-9]{4}')
              THEN CAST(split_part(split_part(created_date, ' ', 1), '/', 3) AS INTEGER) END AS year
  FROM cur
), d AS (
  SELECT CAST(yr AS INTEGER) AS year, CAST(z AS VARCHAR) AS zip
  FROM range(2004, 2019) t(yr), range(10000, 10293) s(z)
), c AS (
  SELECT y.year, y.zip, complaint_type, count(*) AS n
  FROM y JOIN d ON d.year = y.year AND d.zip = y.zip
  GROUP BY y.year, y.zip, complaint_type
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, zip ORDER BY n DESC, complaint_type) AS rank FROM c
)
SELECT d.year, d.zip,
       max(CASE WHEN rank = 1 THEN complaint_type END) AS item_1,
       CAST(max(CASE WHEN rank = 1 THEN n END) AS BIGINT) AS n_1,
       max(CASE WHEN rank = 2 THEN complaint_type END) AS item_2,
       CAST(max(CASE WHEN rank = 2 THEN n END) AS BIGINT) AS n_2,
       max(CASE WHEN rank = 3 THEN complaint_type END) AS item_3,
       CAST(max(CASE WHEN rank = 3 THEN n END) AS BIGINT) AS n_3
FROM d LEFT JOIN r ON r.year = d.year AND r.zip = d.zip
GROUP BY d.year, d.zip

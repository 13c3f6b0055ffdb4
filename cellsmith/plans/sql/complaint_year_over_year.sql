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
), keys AS (
  SELECT borough, complaint_type, year FROM c
  UNION
  SELECT borough, complaint_type, year + 1 FROM c
), j AS (
  SELECT k.borough, k.complaint_type, k.year,
         coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS n_previous
  FROM keys k
  LEFT JOIN c a ON a.borough = k.borough AND a.complaint_type = k.complaint_type AND a.year = k.year
  LEFT JOIN c b ON b.borough = k.borough AND b.complaint_type = k.complaint_type AND b.year = k.year - 1
  WHERE k.year BETWEEN 2005 AND 2018
)
SELECT borough, complaint_type, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS n,
       CAST(n_previous AS BIGINT) AS n_previous, CAST(n - n_previous AS BIGINT) AS change,
       CASE WHEN n_previous > 0 THEN (n - n_previous) / n_previous END AS change_share
FROM j WHERE n > 0 OR n_previous > 0

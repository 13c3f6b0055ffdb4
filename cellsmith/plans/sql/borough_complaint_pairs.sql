WITH cur AS (
  SELECT * FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
)
SELECT borough, complaint_type, CAST(count(*) AS BIGINT) AS n
FROM cur GROUP BY borough, complaint_type

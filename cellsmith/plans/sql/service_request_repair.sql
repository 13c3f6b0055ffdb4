WITH latest AS (
    SELECT DISTINCT unique_key, created_date, borough, incident_zip, received_at FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1
), dated AS (
    SELECT *, split_part(split_part(created_date, ' ', 1), '/', 3) AS part,
        CASE WHEN regexp_matches(incident_zip, '^[0-9]{5}') AND left(incident_zip, 5) <> '00000' THEN left(incident_zip, 5) END AS zip,
        coalesce(borough IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND'), false) AS is_known
    FROM latest
), years AS (
    SELECT *, CASE WHEN regexp_full_match(part, '[0-9]{4}') THEN CAST(part AS INTEGER) END AS stated FROM dated
), usual AS (
    SELECT zip, borough AS usual FROM years WHERE is_known AND zip IS NOT NULL GROUP BY zip, borough
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, borough) = 1
), repaired AS (
    SELECT unique_key,
        CASE WHEN stated IS NULL THEN 'no_year' WHEN stated NOT BETWEEN 2004 AND 2018 THEN 'year_out_of_range' ELSE 'unknown_borough' END AS reason,
        coalesce(stated, CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(left(created_date, 4) AS INTEGER) END) AS year,
        CASE WHEN trim(upper(borough)) IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND') THEN trim(upper(borough)) ELSE usual END AS borough
    FROM years LEFT JOIN usual USING (zip)
    WHERE stated IS NULL OR stated NOT BETWEEN 2004 AND 2018 OR NOT is_known
)
SELECT *, coalesce(year BETWEEN 2004 AND 2018, false) AND borough IS NOT NULL AS is_repaired FROM repaired

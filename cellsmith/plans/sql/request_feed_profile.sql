WITH cells AS (
  SELECT unnest([
    struct_pack(position := 1, column_name := 'unique_key', value := coalesce(CAST(unique_key AS VARCHAR), '')),
    struct_pack(position := 2, column_name := 'created_date', value := coalesce(created_date, '')),
    struct_pack(position := 3, column_name := 'closed_date', value := coalesce(closed_date, '')),
    struct_pack(position := 4, column_name := 'agency', value := coalesce(agency, '')),
    struct_pack(position := 5, column_name := 'complaint_type', value := coalesce(complaint_type, '')),
    struct_pack(position := 6, column_name := 'descriptor', value := coalesce(descriptor, '')),
    struct_pack(position := 7, column_name := 'location_type', value := coalesce(location_type, '')),
    struct_pack(position := 8, column_name := 'incident_zip', value := coalesce(incident_zip, '')),
    struct_pack(position := 9, column_name := 'incident_address', value := coalesce(incident_address, '')),
    struct_pack(position := 10, column_name := 'city', value := coalesce(city, '')),
    struct_pack(position := 11, column_name := 'borough', value := coalesce(borough, '')),
    struct_pack(position := 12, column_name := 'location', value := coalesce(location, '')),
    struct_pack(position := 13, column_name := 'status', value := coalesce(status, '')),
    struct_pack(position := 14, column_name := 'resolution_description', value := coalesce(resolution_description, '')),
    struct_pack(position := 15, column_name := 'received_at', value := coalesce(strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'), ''))
  ]) AS c
  FROM service_requests
), vc AS (
  SELECT c.position AS position, c.column_name AS column_name, c.value AS value, count(*) AS n
  FROM cells GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, value) AS rk FROM vc
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CAST(coalesce(sum(n) FILTER (WHERE value NOT IN ('', 'No Data')), 0) AS BIGINT) AS n_non_empty,
       CAST(coalesce(sum(n) FILTER (WHERE value IN ('', 'No Data')), 0) AS BIGINT) AS n_empty,
       CAST(count(*) AS BIGINT) AS n_distinct,
       count(*) = (SELECT count(*) FROM service_requests) AS is_key,
       list(regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ORDER BY rk) FILTER (WHERE rk <= 5) AS frequent_values
FROM r GROUP BY position, column_name

-- Latest copy of every request by arrival time; copies sharing key and
-- arrival time are identical.
SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor,
       location_type, incident_zip, incident_address, city, borough, location,
       status, resolution_description, received_at
FROM service_requests
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) = 1

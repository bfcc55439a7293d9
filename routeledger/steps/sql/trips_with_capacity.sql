-- uses: allocated_trips
SELECT route, service_date, reason, direction, planned_start, duty, capacity::INT AS capacity
FROM allocated_trips

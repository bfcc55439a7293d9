-- uses: allocated_trips
SELECT route, service_date, reason, direction, planned_start, duty, fleet_column, site
FROM allocated_trips

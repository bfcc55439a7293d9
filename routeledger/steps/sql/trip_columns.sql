SELECT route, service_date, reason, direction, planned_start, duty FROM trips

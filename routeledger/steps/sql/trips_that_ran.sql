-- uses: counted_trips
SELECT route, service_date, direction, planned_start, duty FROM counted_trips WHERE reason IS NULL

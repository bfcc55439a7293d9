-- uses: allocated_trips
SELECT route, service_date, reason, direction, planned_start, duty,
       distance_km::DOUBLE AS distance_km
FROM allocated_trips

-- uses: measured_trips
SELECT route, service_date, direction, planned_start, duty, effective_date, version_src_order,
       distance_km::DOUBLE AS distance_km
FROM measured_trips

-- uses: allocated_trips
SELECT route, service_date, direction, count(*) AS trip_count, km_forward::DOUBLE AS km_forward,
       km_reverse::DOUBLE AS km_reverse, distance_km::DOUBLE AS distance_km
FROM allocated_trips
GROUP BY ALL

-- uses: priced_trips
SELECT route, service_date, reason, direction, planned_start, duty,
       distance_km::DOUBLE AS distance_km, capacity::INT AS capacity, tariff::DOUBLE AS tariff,
       fleet_column, site
FROM priced_trips

-- uses: priced_trips
SELECT route, service_date, reason, direction, planned_start, duty, tariff::DOUBLE AS tariff
FROM priced_trips

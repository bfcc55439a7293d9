-- uses: price_groups
SELECT route, direction, COLUMNS('^(distance_km|tariff|capacity)$')::DOUBLE, service_date,
       COLUMNS('_trips$'), COLUMNS('^(plan|fact|delta)_(km|cost)$')::TEXT::DOUBLE
FROM price_groups
WHERE scope = 'ALL' AND tariff_period = 'p20250401_20250630'

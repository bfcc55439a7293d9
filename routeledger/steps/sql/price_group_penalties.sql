-- uses: price_groups
SELECT route, direction, COLUMNS('^(distance_km|tariff|capacity)$')::DOUBLE, service_date,
       delta_trips, delta_cost::TEXT::DOUBLE AS delta_cost, max_damage::TEXT::DOUBLE AS max_damage
FROM price_groups
WHERE scope = 'ALL' AND tariff_period = 'p20250401_20250630'

-- Every counted trip, once for each tariff row of its route, with what it earns.
-- uses: allocated_trips
SELECT t.*, r.p20250401_20250630 AS tariff, r.p20250101_20250331 AS earlier_tariff,
       t.distance_km::DECIMAL(20, 3) * tariff * t.capacity AS cost
FROM allocated_trips t
LEFT JOIN route_tariffs r ON t.route = upper(r.route)

-- uses: distance_versions, current_capacity
WITH priced AS (
    SELECT id, route, date_event, max(flight_price) AS price
    FROM forecast_incidents JOIN forecast_prices ON id = cds_id
    WHERE route IS NOT NULL AND date_event IS NOT NULL AND flight_price IS NOT NULL
    GROUP BY ALL
), costed AS (
    SELECT i.*, c.capacity * r.tariff::DECIMAL(20, 4) AS per_km,
           per_km * km_forward AS outbound, per_km * km_reverse AS back
    FROM priced i
    ASOF LEFT JOIN distance_versions v ON i.route = v.route AND i.date_event >= v.effective_date
    LEFT JOIN current_capacity c ON i.route = c.route
    LEFT JOIN (SELECT upper(route) AS route, max(p20250401_20250630) AS tariff
               FROM route_tariffs GROUP BY 1) r ON i.route = r.route
)
SELECT id, route, date_event, price::TEXT::DOUBLE AS flight_price,
       outbound::TEXT::DOUBLE AS forward_cost, back::TEXT::DOUBLE AS reverse_cost,
       CASE WHEN abs(price - outbound) <= 0.01 OR abs(price - back) <= 0.01 THEN 'agrees'
            WHEN outbound IS NULL OR back IS NULL THEN 'unknown'
            ELSE 'differs' END AS verdict
FROM costed

-- uses: service_trips, deduplicate_trips, distance_versions, current_capacity
WITH variants AS (
    SELECT unnest(['none', 'one_tariff', 'lost_groups']) AS repair, route, service_date, direction,
           planned_start, reason IS NULL AS ran
    FROM service_trips
    UNION ALL
    SELECT 'tidy_routes',
           translate(upper(regexp_replace(trim(route, ' '), '\.0$', '')), 'ABCEHKMOPTX', 'АВСЕНКМОРТХ'),
           service_date, direction, planned_start, reason IS NULL
    FROM service_trips
    UNION ALL
    SELECT 'resends_once', route, service_date, direction, planned_start,
           reason IS NULL OR regexp_matches(reason, '[рР]/[сС]')
    FROM deduplicate_trips
), tariffs AS (
    SELECT upper(route) AS route, p20250401_20250630 AS tariff,
           row_number() OVER (PARTITION BY upper(route) ORDER BY tariff DESC) = 1 AS highest
    FROM route_tariffs
    WHERE tariff IS NOT NULL
), priced_groups AS (
    SELECT repair, service_date,
           if(direction IN ('от НП', 'Прямое', 'НП'), km_forward, km_reverse)::DECIMAL(20, 3)
               * tariff * capacity AS cost,
           count(planned_start) AS planned, count(*) FILTER (ran) AS run
    FROM variants t
    ASOF JOIN distance_versions v ON t.route = v.route AND t.service_date >= v.effective_date
    JOIN current_capacity c ON t.route = c.route
    JOIN tariffs r ON t.route = r.route AND (r.highest OR repair != 'one_tariff')
    WHERE t.route != '557' AND direction IS NOT NULL AND cost IS NOT NULL
    GROUP BY repair, service_date, t.route, direction, tariff, cost
)
SELECT strftime(service_date, '%Y-%m') AS report_month, repair,
       sum(planned)::BIGINT AS plan_trips, sum(run)::BIGINT AS fact_trips,
       sum(run * cost)::TEXT::DOUBLE AS fact_cost,
       sum(if(run > 0 OR repair = 'lost_groups', (planned - run) * (1000 + 1.01 * cost), 0))
           ::TEXT::DOUBLE AS max_damage
FROM priced_groups
GROUP BY ALL

-- The ten measures per tariff period, scope and day, as exact numbers.
-- uses: price_groups
SELECT scope, service_date, tariff_period,
       coalesce(sum(COLUMNS('^(plan|fact|delta)_trips$')), 0)::BIGINT,
       coalesce(sum(COLUMNS('^(plan|fact|delta)_(km|cost)$|^max_damage$')), 0)
FROM price_groups
GROUP BY scope, service_date, tariff_period

-- Plan and fact of every price group in every scope, under two tariff periods. Scope REST holds
-- the trips at no reported site.
-- uses: priced_trips
WITH scoped AS (
    SELECT * EXCLUDE (tariff),
           unnest(['ALL', if(site IN ('Витебский', 'Горская', 'Зеленогорск'), site, 'REST')]) AS scope,
           [earlier_tariff, tariff] AS tariffs
    FROM priced_trips
), periods AS (
    SELECT *, unnest(['p20250101_20250331', 'p20250401_20250630']) AS tariff_period,
           unnest(tariffs) AS tariff
    FROM scoped
), planned AS (
    SELECT scope, tariff_period, route, direction, distance_km, tariff, capacity, service_date,
           count(planned_start) AS plan_trips
    FROM periods GROUP BY ALL
), ran AS (
    SELECT scope, tariff_period, route, direction, distance_km, tariff, capacity, service_date,
           count(*) AS fact_trips
    FROM periods WHERE reason IS NULL GROUP BY ALL
)
SELECT *,
       plan_trips - fact_trips AS delta_trips,
       plan_trips * distance_km AS plan_km,
       fact_trips * distance_km AS fact_km,
       plan_km - fact_km AS delta_km,
       plan_km * tariff * capacity AS plan_cost,
       fact_km * tariff * capacity AS fact_cost,
       plan_cost - fact_cost AS delta_cost,
       1000 * delta_trips + 1.01 * delta_cost AS max_damage
FROM planned NATURAL LEFT JOIN ran
WHERE distance_km IS NOT NULL AND tariff IS NOT NULL AND capacity IS NOT NULL

-- uses: priced_trips
WITH weighed AS (
    SELECT *, (planned_start IS NOT NULL)::INT AS planned, (reason IS NULL)::INT AS ran,
           (planned - ran) * (1000 + 1.01 * cost) AS penalty,
           bool_and(reason IS NOT NULL) OVER (
               PARTITION BY route, direction, distance_km, tariff, capacity, service_date
           ) AS nothing_ran
    FROM priced_trips
    WHERE cost IS NOT NULL
)
SELECT route, service_date,
       sum(planned)::BIGINT AS plan_trips,
       sum(ran)::BIGINT AS fact_trips,
       sum(planned - ran)::BIGINT AS delta_trips,
       sum(planned * distance_km)::TEXT::DOUBLE AS plan_km,
       sum(ran * distance_km)::TEXT::DOUBLE AS fact_km,
       sum((planned - ran) * distance_km)::TEXT::DOUBLE AS delta_km,
       sum(planned * cost)::TEXT::DOUBLE AS plan_cost,
       sum(ran * cost)::TEXT::DOUBLE AS fact_cost,
       sum((planned - ran) * cost)::TEXT::DOUBLE AS delta_cost,
       sum(penalty)::TEXT::DOUBLE AS max_damage,
       sum(if(nothing_ran, penalty, 0))::TEXT::DOUBLE AS hidden_damage
FROM weighed
GROUP BY ALL

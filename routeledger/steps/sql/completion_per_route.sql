-- uses: service_trips
SELECT route, count(planned_start) AS plan_trips, count(*) - count(reason) AS fact_trips,
       round_even(fact_trips / nullif(plan_trips, 0) * 100 * 100, 0) / 100 AS completion_pct
FROM service_trips
GROUP BY route

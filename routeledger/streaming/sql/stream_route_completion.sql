-- uses: allocated_trips
SELECT route, fleet_column, site, service_date, count(planned_start) AS plan_trips,
       count(*) - count(reason) AS fact_trips,
       round_even(fact_trips / nullif(plan_trips, 0) * 100 * 100, 0) / 100 AS completion_pct
FROM allocated_trips
WHERE fleet_column IS NOT NULL AND site IS NOT NULL
GROUP BY route, fleet_column, site, service_date

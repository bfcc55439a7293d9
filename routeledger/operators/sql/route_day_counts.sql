-- Planned, run and lost service trips per route and day.
-- uses: service_trips
SELECT route, service_date,
       count(planned_start) AS plan_trips,
       count(*) - count(reason) AS fact_trips,
       count(reason) FILTER (planned_start IS NOT NULL) AS lost_trips
FROM service_trips
GROUP BY ALL

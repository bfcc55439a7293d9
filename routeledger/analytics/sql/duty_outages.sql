-- uses: service_trips
WITH departures AS (
    SELECT route, service_date, duty, start_minute, bool_and(reason IS NOT NULL) AS missed
    FROM service_trips
    WHERE duty IS NOT NULL AND start_minute IS NOT NULL
    GROUP BY ALL
), bracketed AS (
    SELECT *,
           max(start_minute) FILTER (NOT missed) OVER (duty_day ORDER BY start_minute) AS ran_before,
           min(start_minute) FILTER (NOT missed) OVER (duty_day ORDER BY start_minute DESC) AS ran_after
    FROM departures
    WINDOW duty_day AS (PARTITION BY route, service_date, duty)
)
SELECT route, service_date, duty, min(start_minute) AS first_minute, max(start_minute) AS last_minute,
       count(*)::INT AS missed_departures, ran_after AS resumed_minute,
       ran_before IS NULL AND ran_after IS NULL AS whole_duty
FROM bracketed
WHERE missed
GROUP BY route, service_date, duty, ran_before, ran_after
HAVING missed_departures >= 2

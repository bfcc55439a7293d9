-- uses: service_trips
WITH departures AS (
    SELECT route, service_date,
           if(direction IN ('от НП', 'Прямое', 'НП'), 'forward', 'reverse') AS heading,
           start_minute, bool_or(reason IS NULL) AS ran
    FROM service_trips
    WHERE direction IS NOT NULL AND start_minute IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT *,
           lead(start_minute) OVER (PARTITION BY route, service_date, heading ORDER BY start_minute)
               - start_minute AS planned_wait,
           lead(start_minute) OVER (PARTITION BY route, service_date, heading, ran ORDER BY start_minute)
               - start_minute AS actual_wait
    FROM departures
)
SELECT route, service_date, heading, count(*)::INT AS planned_departures,
       (count(*) FILTER (ran))::INT AS run_departures, max(planned_wait) AS planned_gap_minutes,
       max(actual_wait) FILTER (ran) AS actual_gap_minutes,
       first(start_minute ORDER BY actual_wait DESC NULLS LAST, start_minute) FILTER (ran)
           AS gap_start_minute
FROM waits
GROUP BY ALL
HAVING actual_gap_minutes > planned_gap_minutes

-- uses: judged_lines
SELECT service_date, route, exported_at::DATE AS export_date, count(*) AS trip_count,
       count(planned_start) AS plan_trips,
       count(*) FILTER (reason IS NULL OR regexp_matches(reason, '[рР]/[сС]')) AS fact_trips
FROM judged_lines
WHERE accepted AND recency = 1
GROUP BY ALL

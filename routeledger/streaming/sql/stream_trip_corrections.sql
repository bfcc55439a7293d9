-- uses: deduplicate_trips
SELECT route, service_date, count(*) AS scheduled_trips,
       count(*) FILTER (reason IS NULL OR regexp_matches(reason, '[рР]/[сС]')) AS run_trips,
       scheduled_trips - run_trips AS lost_trips,
       sum(versions)::BIGINT - scheduled_trips AS superseded_rows
FROM deduplicate_trips
WHERE route != '557' AND service_date IS NOT NULL AND direction IS NOT NULL
  AND planned_start IS NOT NULL AND duty IS NOT NULL
GROUP BY route, service_date

-- uses: service_trips
WITH slips AS (
    SELECT route, service_date,
           split_part(actual_start, ':', 1)::INT * 60 + split_part(actual_start, ':', 2)::INT
               - start_minute AS slip
    FROM service_trips
    WHERE reason IS NULL AND start_minute IS NOT NULL
      AND regexp_full_match(actual_start, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
), delays AS (
    SELECT *, CASE WHEN slip >= 720 THEN slip - 1440 WHEN slip < -720 THEN slip + 1440 ELSE slip END
              AS delay
    FROM slips
)
SELECT strftime(service_date, '%Y-%m') AS report_month, route, count(*) AS timed_trips,
       count(*) FILTER (delay < -1) AS early_trips, count(*) FILTER (delay > 5) AS late_trips,
       (timed_trips - early_trips - late_trips) / timed_trips AS on_time_share,
       sum(delay) / timed_trips AS mean_delay_minutes, max(delay) AS worst_delay_minutes
FROM delays
GROUP BY report_month, route

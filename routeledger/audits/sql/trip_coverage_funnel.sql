-- uses: measured_trips
SELECT strftime(service_date, '%Y-%m') AS report_month,
       CASE WHEN route = '557' THEN 'excluded_route'
            WHEN service_date IS NULL THEN 'bad_date'
            WHEN route IS NULL THEN 'no_route'
            WHEN direction IS NULL THEN 'no_direction'
            WHEN distance_km IS NULL THEN 'no_distance'
            WHEN capacity IS NULL THEN 'no_capacity'
            WHEN tariff_rows = 0 THEN 'no_tariff'
            WHEN tariff_rows > 1 THEN 'multiplied'
            ELSE 'counted' END AS outcome,
       count(*) AS trip_count, count(reason) AS lost_trips, count(DISTINCT route) AS route_count
FROM measured_trips
GROUP BY ALL

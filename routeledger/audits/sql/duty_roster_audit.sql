-- uses: service_trips, read_allocations
WITH worked AS (
    SELECT route, service_date, duty_number, count(*) AS trips
    FROM service_trips WHERE duty_number IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT route, alloc_date AS service_date, duty_number, count(DISTINCT fleet_column) AS claims
    FROM (SELECT *, unnest(duty_numbers) AS duty_number FROM read_allocations)
    WHERE route != '557' AND alloc_date IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT * FROM worked FULL JOIN listed USING (route, service_date, duty_number)
)
SELECT * FROM (
    SELECT route, service_date, duty_number,
           CASE WHEN claims > 1 THEN 'contested'
                WHEN trips IS NULL THEN 'idle'
                WHEN NOT EXISTS (SELECT 1 FROM route_allocations a
                                 WHERE a.route = s.route AND a.alloc_date = s.service_date)
                    THEN 'no_allocation'
                WHEN claims IS NULL AND count(claims) OVER (PARTITION BY route, service_date) > 0
                    THEN 'unlisted' END AS finding,
           coalesce(trips, 0) AS trip_count, coalesce(claims, 0) AS column_count
    FROM slots s
)
WHERE finding IS NOT NULL

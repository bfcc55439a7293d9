-- uses: measured_trips
WITH lacking AS (
    SELECT route, service_date,
           unnest([if(distance_km IS NULL, 'distance', NULL), if(capacity IS NULL, 'capacity', NULL),
                   if(tariff_rows = 0, 'tariff', NULL)]) AS missing_item
    FROM measured_trips
    WHERE route != '557' AND direction IS NOT NULL AND service_date IS NOT NULL
), gaps AS (
    SELECT route, missing_item, count(*) AS trip_count,
           min(service_date) AS first_date, max(service_date) AS last_date,
           translate(upper(regexp_replace(trim(route, ' '), '\.0$', '')),
                     'ABCEHKMOPTX', 'АВСЕНКМОРТХ') AS tidied
    FROM lacking
    WHERE missing_item IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT 'distance' AS item, route FROM route_distances
    UNION SELECT 'capacity', route FROM route_capacity
    UNION SELECT 'tariff', upper(route) FROM route_tariffs
)
SELECT g.* EXCLUDE (tidied), nullif(l.route, g.route) AS suggested_route
FROM gaps g LEFT JOIN listed l ON l.item = g.missing_item AND l.route = g.tidied

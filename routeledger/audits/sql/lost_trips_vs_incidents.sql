-- uses: service_trips, logged_entries
WITH lost AS (
    SELECT route, service_date, count(*) AS trips
    FROM service_trips
    WHERE reason IS NOT NULL AND route NOT IN ('557', '531', '462', '665', '670')
    GROUP BY ALL
), logged AS (
    SELECT route, date_event AS service_date, count(*) AS incidents
    FROM logged_entries
    WHERE kind = 'forecast' AND date_event IS NOT NULL AND NOT cancelled AND NOT off_route
    GROUP BY ALL
)
SELECT route, service_date, coalesce(trips, 0) AS lost_trips,
       coalesce(incidents, 0) AS incident_count,
       CASE WHEN trips = incidents THEN 'agree' WHEN incidents IS NULL THEN 'not_logged'
            WHEN trips IS NULL THEN 'no_lost_trip' ELSE 'counts_differ' END AS finding
FROM lost FULL JOIN logged USING (route, service_date)

-- Plan and fact of allocated trips per route, fleet column, site and day.
-- uses: priced_trips
SELECT report_month, route, fleet_column, site, service_date,
       count(planned_start) AS planned, count(*) - count(reason) AS ran
FROM priced_trips
WHERE fleet_column IS NOT NULL AND site IS NOT NULL
GROUP BY ALL

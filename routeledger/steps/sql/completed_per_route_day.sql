-- uses: service_trips
SELECT route, service_date, count(*) AS fact_trips FROM service_trips WHERE reason IS NULL GROUP BY ALL

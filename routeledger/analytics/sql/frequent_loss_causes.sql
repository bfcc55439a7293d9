-- uses: service_trips
SELECT *, (sum(estimated_trips) OVER ())::BIGINT AS total_lost
FROM (
    SELECT route, cause, count(*) AS estimated_trips
    FROM service_trips WHERE reason IS NOT NULL GROUP BY ALL
)
QUALIFY estimated_trips * 1000 >= total_lost

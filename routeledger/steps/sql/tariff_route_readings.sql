SELECT route, count(*) AS row_count, upper(route) AS route_key FROM route_tariffs GROUP BY ALL

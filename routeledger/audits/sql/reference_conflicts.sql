SELECT * FROM (
    SELECT 'route_distances' AS table_name, route, effective_date, count(*) AS row_count,
           count(DISTINCT [km_forward, km_reverse]) AS variants, min(src_order) AS winning_src_order
    FROM route_distances WHERE effective_date IS NOT NULL GROUP BY route, effective_date
    UNION ALL
    SELECT 'route_capacity', route, NULL, count(*), count(DISTINCT [capacity]), max(src_order)
    FROM route_capacity GROUP BY route
    UNION ALL
    SELECT 'route_tariffs', upper(route), NULL, count(*),
           count(DISTINCT list_value(*COLUMNS('^p[0-9]{8}_[0-9]{8}$'))), NULL
    FROM route_tariffs GROUP BY upper(route)
)
WHERE route IS NOT NULL AND row_count > 1

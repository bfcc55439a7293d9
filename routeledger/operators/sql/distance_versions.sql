-- The first sheet row for each route and effective date.
SELECT DISTINCT ON (route, effective_date) *
FROM route_distances
WHERE route IS NOT NULL AND effective_date IS NOT NULL
ORDER BY route, effective_date, src_order

-- The last sheet row for each route.
SELECT route, capacity
FROM route_capacity
WHERE src_order IN (SELECT max(src_order) FROM route_capacity GROUP BY route)

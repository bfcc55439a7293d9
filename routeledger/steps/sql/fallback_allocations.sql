-- uses: read_allocations
SELECT route, alloc_date AS service_date, src_order, fleet_column, site
FROM read_allocations
WHERE route IS NOT NULL AND alloc_date IS NOT NULL
  AND src_order IN (SELECT min(src_order) FROM route_allocations GROUP BY route, alloc_date)

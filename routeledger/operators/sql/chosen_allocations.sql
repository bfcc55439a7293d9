-- For each route, day and duty that has trips, the best of its candidate allocations.
-- uses: dated_trips, read_allocations
SELECT d.*, a.src_order AS allocation_src_order, a.fleet_column, a.site,
       coalesce(list_contains(a.duty_numbers, d.duty_number), false) AS duty_listed
FROM (SELECT DISTINCT route, service_date, duty_number FROM dated_trips) d
JOIN read_allocations a ON d.route = a.route AND d.service_date = a.alloc_date
QUALIFY row_number() OVER (
    PARTITION BY d.route, d.service_date, d.duty_number ORDER BY duty_listed DESC, a.src_order
) = 1

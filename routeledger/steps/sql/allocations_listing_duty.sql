-- uses: read_allocations
SELECT src_order, route, alloc_date, coalesce(list_contains(duty_numbers, 1), false) AS lists_duty
FROM read_allocations

-- uses: read_allocations
SELECT strftime(alloc_date, '%Y-%m') AS report_month, fleet_column, a.site AS allocated_site,
       s.site AS mapped_site, count(*) AS allocation_rows, count(DISTINCT route) AS route_count
FROM read_allocations a LEFT JOIN column_sites s ON a.fleet_column = s.column_num
WHERE a.site IS NULL OR s.site IS NULL OR a.site != s.site
GROUP BY ALL

-- uses: dated_trips, chosen_allocations
SELECT t.route, t.service_date, direction, planned_start, duty,
       CASE duty_listed WHEN true THEN 'duty' WHEN false THEN 'fallback' ELSE 'none' END AS match_kind,
       allocation_src_order, fleet_column, site
FROM dated_trips t
LEFT JOIN chosen_allocations a
       ON t.route = a.route AND t.service_date = a.service_date
      AND t.duty_number IS NOT DISTINCT FROM a.duty_number
WHERE t.service_date IS NOT NULL

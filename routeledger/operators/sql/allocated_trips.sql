-- Every counted trip once, with its distance, capacity and allocation.
-- uses: measured_trips, chosen_allocations
SELECT t.*, a.fleet_column, a.site, strftime(t.service_date, '%Y-%m') AS report_month
FROM measured_trips t
LEFT JOIN chosen_allocations a
       ON t.route = a.route AND t.service_date = a.service_date
      AND t.duty_number IS NOT DISTINCT FROM a.duty_number
WHERE t.service_date IS NOT NULL AND t.route IS DISTINCT FROM '557'

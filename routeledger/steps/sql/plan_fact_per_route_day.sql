-- uses: planned_per_route_day, completed_per_route_day
SELECT * FROM planned_per_route_day FULL JOIN completed_per_route_day USING (route, service_date)

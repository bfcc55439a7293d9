-- uses: route_day_counts
SELECT route, service_date, plan_trips FROM route_day_counts

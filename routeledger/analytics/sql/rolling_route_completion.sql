-- uses: route_day_counts
SELECT d.route, d.service_date, d.plan_trips, d.fact_trips,
       sum(e.fact_trips) FILTER (e.service_date > d.service_date - 7)
           / nullif(sum(e.plan_trips) FILTER (e.service_date > d.service_date - 7), 0) AS completion_7d,
       sum(e.fact_trips) / nullif(sum(e.plan_trips), 0) AS completion_28d,
       count(*)::INT AS active_days_28d
FROM route_day_counts d
JOIN route_day_counts e
  ON e.route = d.route AND e.service_date BETWEEN d.service_date - 27 AND d.service_date
GROUP BY ALL

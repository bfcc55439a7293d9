-- uses: completion_counts
WITH levels AS (
    SELECT 'route_day' AS row_level, * FROM completion_counts
    UNION ALL BY NAME
    SELECT 'column_day' AS row_level, * EXCLUDE (route) FROM completion_counts
    UNION ALL BY NAME
    SELECT 'route_month' AS row_level, * EXCLUDE (service_date) FROM completion_counts
    UNION ALL BY NAME
    SELECT 'column_month' AS row_level, * EXCLUDE (route, service_date) FROM completion_counts
)
SELECT report_month, fleet_column, row_level, route, service_date,
       sum(planned)::BIGINT AS plan_trips, sum(ran)::BIGINT AS fact_trips,
       round_even(fact_trips / nullif(plan_trips, 0) * 100 * 100, 0) / 100 AS completion_pct
FROM levels
GROUP BY report_month, fleet_column, row_level, route, service_date

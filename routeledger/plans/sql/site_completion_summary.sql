-- uses: completion_counts
WITH levels AS (
    SELECT 'column' AS row_level, * FROM completion_counts
    UNION ALL BY NAME
    SELECT 'site' AS row_level, * EXCLUDE (fleet_column) FROM completion_counts
)
SELECT report_month, row_level, site, fleet_column,
       sum(planned)::BIGINT AS plan_trips, sum(ran)::BIGINT AS fact_trips,
       round_even(fact_trips / nullif(plan_trips, 0) * 100 * 100, 0) / 100 AS completion_pct
FROM levels
GROUP BY report_month, row_level, site, fleet_column

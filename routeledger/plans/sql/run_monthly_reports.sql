-- uses: priced_trips, reported_figures, completion_report, site_completion_summary, damage_cells
WITH stored AS (
    SELECT 'prepare_trips' AS report, report_month, distance_km::DECIMAL(38, 9) AS control
    FROM priced_trips
    UNION ALL
    SELECT 'plan_fact_report', strftime(service_date, '%Y-%m'), max_damage FROM reported_figures
    UNION ALL
    SELECT 'completion_report', report_month, month_total::DECIMAL(18, 2) FROM completion_report
    UNION ALL
    SELECT 'site_completion_summary', report_month, completion_pct::DECIMAL(18, 2)
    FROM site_completion_summary
    UNION ALL
    SELECT 'damage_report', strftime(date_event, '%Y-%m'),
           sum(forecast_damage + confirmed_damage)::DECIMAL(38, 9)
    FROM damage_cells GROUP BY scope, date_event
)
SELECT report, report_month, count(*) AS row_count,
       coalesce(sum(control), 0)::TEXT::DOUBLE AS control_total
FROM stored
GROUP BY ALL

-- uses: plan_fact_report, completion_report, route_mileage_report
WITH lines AS (
    SELECT 'plan_fact_report' AS report, strftime(service_date, '%Y-%m') AS report_month, scope,
           [service_date::TEXT] AS place, strftime(service_date, '%d.%m') AS row_label,
           max_damage AS figure
    FROM plan_fact_report
    UNION ALL
    SELECT 'completion_report', report_month, 'ALL',
           [fleet_column, if(row_level = 'route', '1', '2'), route], fleet_column || '/' || route,
           month_total
    FROM completion_report
    UNION ALL
    SELECT 'route_mileage_report', report_month, 'ALL', [route], route, fact_km
    FROM route_mileage_report
)
SELECT report, report_month, scope,
       row_number() OVER (PARTITION BY report, report_month, scope ORDER BY place) AS line_no,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
        'Октябрь', 'Ноябрь', 'Декабрь'][right(report_month, 2)::INT] AS month_name,
       row_label, figure
FROM lines

SELECT responsible_department,
       coalesce(reason_event, '') LIKE '%Отсутствие водителя%' AS note_matches, count(*) AS row_count
FROM forecast_incidents
GROUP BY ALL

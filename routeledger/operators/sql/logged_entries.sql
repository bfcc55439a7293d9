-- Every incident and act with its site, department and category, and why it is left out, if it is.
WITH entries AS (
    SELECT 'forecast' AS kind, *, type_event IS NOT DISTINCT FROM 'Нет' AS cancelled,
           coalesce(route IN ('557', '531', '462', '665', '670'), true) AS off_route
    FROM forecast_incidents
    UNION ALL BY NAME
    SELECT 'act' AS kind, *, add_info IS NOT DISTINCT FROM 'Нарушение снято' AS cancelled,
           false AS off_route
    FROM confirmed_acts
), coded AS (
    SELECT e.*, s.site, coalesce(c.non_penalty, false) AS exempt,
           coalesce(e.responsible_department, c.department) AS department,
           coalesce(e.reason_event, '') AS note,
           strftime(e.date_event, '%Y-%m') AS report_month
    FROM entries e
    LEFT JOIN column_sites s USING (column_num)
    LEFT JOIN event_codes c USING (event)
)
SELECT *, CASE
    WHEN department IN ('Ремзона', 'ОЭДО') THEN department
    WHEN department = 'Эксплуатация' AND note NOT LIKE '%Запланированный срыв%'
        THEN 'Отсутствие водителя'
    WHEN (department IN ('ОЭ', 'Эксплуатация') OR regexp_full_match(department, 'Колонна № [0-9]+'))
         AND note NOT LIKE '%Отсутствие водителя%' THEN 'ОЭ'
    WHEN department IN ('ОБД', 'Топливо', 'Другое', 'ОБД/Топливо/Другое', 'ЦДС') THEN 'Другое'
    ELSE 'Неизвестно' END AS category
FROM coded

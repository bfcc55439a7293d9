-- uses: valued_entries
SELECT kind, id, date_event, site, department, event, reason_event,
       coalesce(sum(damage), 0)::TEXT::DOUBLE AS damage,
       CASE WHEN department IS NULL THEN 'no_department'
            WHEN regexp_full_match(department, 'Эксплуатация|ОЭ|Колонна № [0-9]+')
                THEN 'driver_absence'
            ELSE 'unknown_department' END AS miss_kind
FROM valued_entries
WHERE category = 'Неизвестно'
GROUP BY ALL

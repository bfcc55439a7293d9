-- uses: valued_entries
WITH named AS (
    SELECT *, 1 AS rule_no, false AS stood_aside FROM valued_entries WHERE department = 'Ремзона'
    UNION ALL
    SELECT *, 2, false FROM valued_entries WHERE department = 'ОЭДО'
    UNION ALL
    SELECT *, 3, note LIKE '%Запланированный срыв%' FROM valued_entries
    WHERE department = 'Эксплуатация'
    UNION ALL
    SELECT *, 4, note LIKE '%Отсутствие водителя%' FROM valued_entries
    WHERE department IN ('ОЭ', 'Эксплуатация') OR regexp_full_match(department, 'Колонна № [0-9]+')
    UNION ALL
    SELECT *, 5, false FROM valued_entries
    WHERE department IN ('ОБД', 'Топливо', 'Другое', 'ОБД/Топливо/Другое', 'ЦДС')
)
SELECT kind, report_month, rule_no, stood_aside, category, count(DISTINCT id) AS incident_count,
       coalesce(sum(damage), 0)::TEXT::DOUBLE AS total_damage
FROM named
GROUP BY ALL

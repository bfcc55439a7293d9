-- Every file of a daily export, with its lines, its verdict and the age of its export.
SELECT file_id, report_day, exported_at,
       dense_rank() OVER (PARTITION BY report_day ORDER BY exported_at DESC) AS recency,
       string_split_regex(regexp_replace(try(decode(body)), '^\x{FEFF}', ''), '\r?\n') AS lines,
       coalesce(
           lines[1] = 'Дата;Маршрут;Наряд;Борт;Направление;Причина;План начало;Факт начало', false
       ) AS usable
FROM inbox_files
WHERE file_kind = 'daily_csv' AND report_day IS NOT NULL

-- uses: judged_files, judged_lines
SELECT service_date, route, reason, direction, planned_start, duty,
       count(*) FILTER (recency = 2) AS old_copies, count(*) FILTER (recency = 1) AS new_copies
FROM judged_lines
WHERE accepted AND service_date IN (SELECT report_day FROM judged_files WHERE recency = 2)
GROUP BY ALL
HAVING old_copies != new_copies

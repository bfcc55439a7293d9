-- uses: judged_lines
SELECT file_id, service_date, route, reason, direction, planned_start, duty
FROM judged_lines
WHERE accepted AND recency = 1

-- uses: judged_files, judged_lines
WITH calendar AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day
    FROM judged_files
), deliveries AS (
    SELECT report_day, count(DISTINCT exported_at) AS exports,
           (min(exported_at)::DATE - report_day - 1)::INT AS days_late,
           count(*) FILTER (recency = 1) AS files,
           count(*) FILTER (recency = 1 AND NOT usable) AS rejected_files
    FROM calendar LEFT JOIN judged_files USING (report_day)
    GROUP BY report_day
), contents AS (
    SELECT d.*, count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (NOT accepted) AS rejected_lines
    FROM deliveries d LEFT JOIN judged_lines l ON l.service_date = d.report_day AND l.recency = 1
    GROUP BY ALL
)
SELECT report_day,
       CASE WHEN files = 0 THEN 'missing' WHEN accepted_lines = 0 THEN 'unusable'
            WHEN rejected_files > 0 THEN 'partial' ELSE 'loaded' END AS delivery,
       * EXCLUDE (report_day)
FROM contents

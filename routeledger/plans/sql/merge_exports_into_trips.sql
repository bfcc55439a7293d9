-- uses: ingest_daily_exports, dated_trips
SELECT * EXCLUDE (file_id), 'export' AS origin FROM ingest_daily_exports
UNION ALL
SELECT service_date, route, raw_reason, direction, planned_start, duty, 'stored'
FROM dated_trips ANTI JOIN ingest_daily_exports USING (service_date)

-- uses: completion_subtotals
SELECT * EXCLUDE (row_level, service_date) FROM completion_subtotals WHERE service_date IS NULL

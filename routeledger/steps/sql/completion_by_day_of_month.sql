-- uses: completion_report
SELECT * FROM completion_report

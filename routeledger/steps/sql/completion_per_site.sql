-- uses: site_completion_summary
SELECT * FROM site_completion_summary

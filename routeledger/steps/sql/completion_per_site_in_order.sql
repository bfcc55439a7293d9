-- uses: site_completion_summary
SELECT * FROM site_completion_summary ORDER BY report_month, site, fleet_column NULLS LAST

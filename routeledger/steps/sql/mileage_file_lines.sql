-- uses: publish_report_files
SELECT * FROM publish_report_files WHERE report = 'route_mileage_report'

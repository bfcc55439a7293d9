-- uses: route_mileage_report
SELECT * FROM route_mileage_report

-- uses: damage_report
SELECT * FROM damage_report

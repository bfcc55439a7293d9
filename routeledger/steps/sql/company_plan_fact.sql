-- uses: plan_fact_report
SELECT * EXCLUDE (scope) FROM plan_fact_report WHERE scope = 'ALL'

-- uses: plan_fact_report
SELECT * FROM plan_fact_report

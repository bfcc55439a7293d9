-- uses: plan_fact_report, valued_entries
WITH days AS (
    SELECT scope, service_date, sum(damage)::TEXT::DOUBLE AS damage, max_damage
    FROM plan_fact_report d
    LEFT JOIN valued_entries e
           ON e.date_event = d.service_date AND e.kind = 'forecast'
          AND e.site IS NOT NULL AND d.scope IN ('ALL', e.site)
    GROUP BY scope, service_date, max_damage
)
SELECT scope, service_date, coalesce(damage, 0) AS forecast_damage, max_damage,
       if(damage != 0, damage / nullif(max_damage, 0), 0) AS forecast_share
FROM days

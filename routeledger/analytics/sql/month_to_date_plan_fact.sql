-- uses: reported_figures
SELECT scope, service_date,
       (sum(plan_trips) OVER so_far)::BIGINT AS mtd_plan_trips,
       (sum(fact_trips) OVER so_far)::BIGINT AS mtd_fact_trips,
       (sum(plan_cost) OVER so_far)::TEXT::DOUBLE AS mtd_plan_cost,
       (sum(fact_cost) OVER so_far)::TEXT::DOUBLE AS mtd_fact_cost,
       (sum(max_damage) OVER so_far)::TEXT::DOUBLE AS mtd_max_damage,
       mtd_fact_trips / nullif(mtd_plan_trips, 0) AS mtd_completion,
       (SELECT sum(p.max_damage) FROM reported_figures p
        WHERE p.scope = d.scope AND date_diff('month', p.service_date, d.service_date) = 1
          AND day(p.service_date) <= day(d.service_date))::TEXT::DOUBLE AS prior_mtd_max_damage
FROM reported_figures d
WINDOW so_far AS (PARTITION BY scope, date_trunc('month', service_date) ORDER BY service_date)

-- uses: daily_figures
WITH days AS (
    SELECT service_date,
           sum(if(scope = 'ALL', max_damage, 0)) AS company,
           sum(if(scope NOT IN ('ALL', 'REST'), max_damage, 0)) AS sites,
           sum(if(scope = 'REST', max_damage, 0)) AS rest,
           sum(if(scope = 'REST', plan_trips, 0))::BIGINT AS rest_plan_trips
    FROM daily_figures
    WHERE tariff_period = 'p20250401_20250630'
    GROUP BY ALL
)
SELECT service_date, company::TEXT::DOUBLE AS company_damage, sites::TEXT::DOUBLE AS sites_damage,
       rest::TEXT::DOUBLE AS rest_damage, (company - sites - rest)::TEXT::DOUBLE AS split_damage,
       rest_plan_trips
FROM days

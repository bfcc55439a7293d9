-- uses: damage_cells, reported_figures
SELECT c.scope, date_event, category, forecast_count, c.forecast_damage::TEXT::DOUBLE AS forecast_damage,
       CASE WHEN max_damage IS NULL OR c.forecast_damage = 0 THEN 0
            ELSE c.forecast_damage::TEXT::DOUBLE / nullif(max_damage, 0)::TEXT::DOUBLE
       END AS forecast_share,
       confirmed_damage::TEXT::DOUBLE AS confirmed_damage
FROM damage_cells c
LEFT JOIN reported_figures d ON d.scope = c.scope AND d.service_date = c.date_event

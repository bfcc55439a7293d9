-- uses: damage_in_long_form
PIVOT damage_in_long_form
ON category IN (
    'Отсутствие водителя' AS no_driver, 'Ремзона' AS repair, 'ОЭ' AS operations,
    'Другое' AS other, 'ОЭДО' AS oedo
)
USING max(forecast_count) AS forecast_count, max(forecast_damage) AS forecast_damage,
      max(forecast_share) AS forecast_share, max(confirmed_damage) AS confirmed_damage
GROUP BY scope, date_event

-- uses: damage_in_wide_form, damage_in_long_form
WITH busy_days AS (
    SELECT * FROM damage_in_wide_form
    SEMI JOIN (
        SELECT scope, date_event FROM damage_in_long_form
        WHERE forecast_count != 0 OR forecast_damage != 0 OR confirmed_damage != 0
    ) USING (scope, date_event)
)
SELECT * FROM (SELECT scope, date_event FROM damage_in_wide_form)
LEFT JOIN busy_days USING (scope, date_event)

-- uses: valued_entries
WITH horizons AS (
    SELECT *, unnest([7, 14, 30, 60]) AS horizon_days FROM valued_entries
), timed AS (
    SELECT *, kind = 'act' AND recorded_at::DATE - date_event <= horizon_days AS in_time FROM horizons
)
SELECT report_month, category, horizon_days,
       coalesce(sum(damage) FILTER (kind = 'forecast'), 0)::TEXT::DOUBLE AS forecast_damage,
       count(DISTINCT id) FILTER (in_time) AS confirmed_count,
       coalesce(sum(damage) FILTER (in_time), 0)::TEXT::DOUBLE AS confirmed_damage,
       confirmed_damage / nullif(forecast_damage, 0) AS confirmed_ratio
FROM timed
GROUP BY report_month, category, horizon_days

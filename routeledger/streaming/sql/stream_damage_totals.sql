-- uses: valued_entries
SELECT report_month, site, category,
       count(DISTINCT id) FILTER (kind = 'forecast') AS forecast_count,
       coalesce(sum(damage) FILTER (kind = 'forecast'), 0)::TEXT::DOUBLE AS forecast_damage,
       count(DISTINCT id) FILTER (kind = 'act') AS confirmed_count,
       coalesce(sum(damage) FILTER (kind = 'act'), 0)::TEXT::DOUBLE AS confirmed_damage
FROM valued_entries
WHERE site IS NOT NULL
GROUP BY ALL

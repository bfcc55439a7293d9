-- Entries and damage for every cell of the damage report, as exact numbers.
-- uses: damage_report_cells, valued_entries
SELECT c.*, count(DISTINCT id) FILTER (kind = 'forecast') AS forecast_count,
       coalesce(sum(damage) FILTER (kind = 'forecast'), 0) AS forecast_damage,
       coalesce(sum(damage) FILTER (kind = 'act'), 0) AS confirmed_damage
FROM damage_report_cells c
LEFT JOIN valued_entries e
       ON e.date_event = c.date_event AND e.category = c.category
      AND e.site IS NOT NULL AND c.scope IN ('ALL', e.site)
GROUP BY ALL

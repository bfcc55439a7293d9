-- uses: logged_entries, entry_prices
SELECT kind, report_month,
       CASE WHEN date_event IS NULL THEN 'undated'
            WHEN off_route THEN 'excluded_route'
            WHEN cancelled THEN 'cancelled'
            WHEN priced IS NULL THEN 'unpriced'
            WHEN site IS NULL THEN 'no_site'
            WHEN category = 'Неизвестно' THEN 'unknown_category'
            ELSE 'reported' END AS outcome,
       count(*) AS incident_count, coalesce(sum(potential_damage), 0)::TEXT::DOUBLE AS entered_damage
FROM logged_entries
LEFT JOIN (SELECT DISTINCT kind, id, true AS priced FROM entry_prices) USING (kind, id)
GROUP BY ALL

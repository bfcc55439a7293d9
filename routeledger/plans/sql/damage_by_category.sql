-- uses: valued_entries
WITH levels AS (
    SELECT 'site' AS row_level, * FROM valued_entries WHERE site IS NOT NULL
    UNION ALL BY NAME
    SELECT 'company' AS row_level, * EXCLUDE (site) FROM valued_entries WHERE site IS NOT NULL
)
SELECT kind, row_level, site, date_event, category, count(DISTINCT id) AS incident_count,
       coalesce(sum(damage), 0)::TEXT::DOUBLE AS total_damage
FROM levels
GROUP BY ALL

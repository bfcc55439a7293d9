WITH marked AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY route ORDER BY recorded_at)
              > INTERVAL 120 MINUTES AS opens_burst
    FROM forecast_incidents
    WHERE route IS NOT NULL AND recorded_at IS NOT NULL AND type_event IS DISTINCT FROM 'Нет'
), numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY route ORDER BY recorded_at) AS burst
    FROM marked
)
SELECT route, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       count(*) AS incident_count, coalesce(sum(potential_damage), 0)::TEXT::DOUBLE AS entered_damage
FROM numbered
GROUP BY route, burst
HAVING incident_count >= 3
